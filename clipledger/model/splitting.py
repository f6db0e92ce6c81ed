"""Deterministic, hash-based splitting of rows into ``train`` and ``validation`` sets.

For a row with ``n`` copies, ``floor(n * validation_share + u)`` are held out, where ``u`` in [0, 1) is the row's hash.
Each copy is therefore held out with probability ``validation_share``, and duplicates are split proportionally.
Unlike ``randomSplit``, the result does not depend on partitioning, row order or task retries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.operators.skew import count_copies, repeat_rows

VALIDATION_SHARE = 0.2
SEED = 42


def assign_splits(
    df: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column that assigns each row to ``train`` or ``validation``."""
    split = F.when(F.col("copy_no") <= F.col("held_out"), "validation").otherwise(
        "train"
    )
    return repeat_rows(_count_held_out(df, validation_share, seed)).select(
        *df.columns, split.alias("side")
    )


def count_by_split(
    df: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Count the ``copies`` of each distinct row per ``side``, using the same split as ``assign_splits``."""
    held_out = F.col("held_out")
    splits = F.stack(
        F.lit(2),
        F.lit("train"),
        F.col("copies") - held_out,
        F.lit("validation"),
        held_out,
    )
    counts_df = _count_held_out(df, validation_share, seed).select(
        *df.columns, splits.alias("side", "copies")
    )
    return counts_df.filter(F.col("copies") > 0)


def _count_held_out(df: DataFrame, validation_share: float, seed: int) -> DataFrame:
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 32) / 2**32
    )
    return count_copies(df).withColumn(
        "held_out", F.floor(F.col("copies") * validation_share + uniform_hash)
    )
