"""Skew-aware joins, row replication and deduplication for tables dominated by hot keys or duplicate rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.session import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 128 * 2**20

# Minimum row count for a hot key. Any key outside the top 1,000 accounts for less than 0.1% of the table.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1000
SAMPLE_FRACTION = 0.01

# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 6%.
FILTER_WORDS = 2**20

# Maximum number of copies of a row to generate in a single chunk.
RUN_LENGTH = 100_000


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left- or inner-join ``df`` to ``lookup_df`` without shuffling rows that have hot keys.

    The join keys in ``df`` must be non-null, and ``lookup_df`` must be materialized with one row per key.

    The lookup is broadcast if its estimated size is at most ``broadcast_bytes`` and broadcast joins are enabled.
    Otherwise, rows with hot keys are broadcast-joined to their lookup rows (at most ``MAX_HOT_KEYS``) and the rest
    use a shuffle join. Hot keys are detected by sampling, which affects the join strategy but never the result.
    Pass ``keys_like`` to sample a cheaper DataFrame that has the same keys as ``df``.
    """
    join_keys = list(join_keys)
    if _can_broadcast(lookup_df, broadcast_bytes):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys = _find_hot_keys(
        df if keys_like is None else keys_like, join_keys, hot_rows
    )
    if not hot_keys.num_rows:
        return df.join(lookup_df, join_keys, how)
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    hot_joined_df = df.join(hot_keys_df, join_keys, "left_semi").join(
        F.broadcast(lookup_df.join(hot_keys_df, join_keys, "left_semi")), join_keys, how
    )
    return (
        df.join(hot_keys_df, join_keys, "left_anti")
        .join(lookup_df, join_keys, how)
        .unionByName(hot_joined_df)
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``skew_aware_join``, optimized for a materialized ``df`` in which few rows have a match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only the rows that
    pass it are shuffled and joined; the others cannot have a match. A left join materializes the candidate rows,
    so it rescans ``df`` only for the filtered-out rows, and skips that scan if only matches are used downstream.
    """
    join_keys = list(join_keys)
    if _can_broadcast(lookup_df, MAX_BROADCAST_BYTES):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df = probed_df.filter(might_match).select(*df.columns)
    if how == "inner":
        return skew_aware_join(candidates_df, lookup_df, join_keys, how)
    joined_df = skew_aware_join(materialize(candidates_df), lookup_df, join_keys, how)
    return joined_df.unionByName(
        probed_df.filter(~might_match).select(*df.columns), allowMissingColumns=True
    )


def find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys with an estimated ``hot_rows`` or more rows, with a broadcast hint."""
    return F.broadcast(
        df.sparkSession.createDataFrame(_find_hot_keys(df, list(key_columns), hot_rows))
    )


def repeat_rows(counts_df: DataFrame, *, run_length: int = RUN_LENGTH) -> DataFrame:
    """Replicate each row ``copies`` times, numbering the copies from 1 in ``copy_no``.

    Rows with more than ``run_length`` copies are first split into chunks and repartitioned across tasks.
    """
    columns = [column for column in counts_df.columns if column != "copies"]
    single_chunk_df = counts_df.filter(
        F.col("copies").between(1, run_length)
    ).withColumn("_first", F.lit(1))
    multi_chunk_df = (
        counts_df.filter(F.col("copies") > run_length)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), "copies", F.lit(run_length)))
        )
        .repartition(get_shuffle_partitions(counts_df.sparkSession), *columns, "_first")
    )
    copy_numbers = F.sequence(
        "_first", F.least("copies", F.col("_first") + run_length - 1)
    )
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *columns, F.explode(copy_numbers).alias("copy_no")
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in ``copies``, using partial aggregation before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def row_weight(df: DataFrame) -> Column:
    """Return the weight of each row: the ``copies`` column if present, otherwise 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1)


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a streaming DataFrame by ``id_column``.

    Unlike an aggregation, streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task. To limit
    skew, each task first deduplicates within its own Arrow batches, which requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_column)
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def _can_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Check whether broadcast joins are enabled and the estimated size of ``df`` is at most ``max_bytes``.

    Row size is estimated from its string representation, plus overhead for each column and its hash table entry.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * len(df.columns) + 64
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _find_hot_keys(df: DataFrame, key_columns: list[str], hot_rows: int) -> pa.Table:
    sample_counts_df = count_copies(
        df.select(*key_columns).sample(SAMPLE_FRACTION, seed=0)
    )
    hot_keys_df = (
        sample_counts_df.filter(F.col("copies") >= hot_rows * SAMPLE_FRACTION)
        .orderBy(F.desc("copies"))
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys_df.drop("copies").toArrow()
