"""Point-in-time redemption history for each receipt's user, merchant and coupon, as of the receipt date."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.parsing import parse_day
from clipledger.functions.samples import REDEMPTION_WINDOW_DAYS
from clipledger.model.features import is_redeemed
from clipledger.operators.events import filter_not_null
from clipledger.operators.skew import HOT_KEY_ROWS, find_hot_keys, skew_aware_join
from clipledger.session import materialize, run_concurrently, tasks_for
from clipledger.sources.schemas import RECEIPT_KEY

# Entities to compute history for, mapped to their key columns.
ENTITY_KEYS = {
    "user": ("user_id",),
    "merchant": ("merchant_id",),
    "coupon": ("coupon_id",),
    "pair": ("user_id", "merchant_id"),
}

# Entities that share a shuffle. Within a group, each entity's key is a prefix of the next entity's key.
SHUFFLE_GROUPS = (("coupon",), ("merchant",), ("user", "pair"))

# Rows that need not be co-located by key are salted in blocks of 2 ** RUN_BITS consecutive rows.
RUN_BITS = 10


def with_history(
    training: DataFrame, scoring: DataFrame, *, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Union training and scoring receipts and add ``<entity>_receipts`` and ``<entity>_redeemed`` per ``ENTITY_KEYS``.

    To prevent label leakage, only training receipts whose redemption window closed before the row's date count.
    Counts are null if an id or the date is missing. Most keys use a window over their receipts. Keys with at least
    ``hot_rows`` rows stay spread across partitions and are joined to cumulative daily totals to avoid skew.
    """
    labelled = training.select(
        F.lit("training").alias("data_set"), *RECEIPT_KEY, "label"
    )
    unlabelled = scoring.select(F.lit("scoring").alias("data_set"), *RECEIPT_KEY)
    day = F.unix_date(parse_day(F.col("date_received")))
    salt = F.shiftright(F.monotonically_increasing_id(), RUN_BITS)
    combined = labelled.unionByName(unlabelled, allowMissingColumns=True)
    receipts = materialize(combined.withColumns({"day": day, "run": salt}))
    history_jobs = (
        partial(_compute_hot_key_history, receipts, entity, hot_rows)
        for entity in ENTITY_KEYS
    )
    num_tasks, *histories = run_concurrently(
        receipts.sparkSession, partial(tasks_for, receipts), *history_jobs
    )
    df = receipts
    hot_history = dict(zip(ENTITY_KEYS, histories, strict=True))
    for entities in SHUFFLE_GROUPS:
        for entity in entities:
            join_key = _key(ENTITY_KEYS[entity])
            df = skew_aware_join(
                df.select("*", join_key),
                hot_history[entity],
                ["key"],
                keys_like=receipts.select(join_key),
            ).drop("key")
        df = _fill_remaining_counts(df, entities, num_tasks)
    return df.select(
        *labelled.columns, *(name for entity in ENTITY_KEYS for name in _counts(entity))
    )


def _key(key_cols: Sequence[str]) -> Column:
    """Build a struct join key. It is never null, so skew from null ids is handled like any other hot key."""
    return F.struct(F.struct(*key_cols).alias("ids"), "day").alias("key")


def _counts(subject: str) -> dict[str, Column]:
    eligible = F.col("day").isNotNull() & F.col("label").isNotNull()
    return {
        f"{subject}_receipts": F.count_if(eligible),
        f"{subject}_redeemed": F.count_if(eligible & is_redeemed()),
    }


def _over_matured_receipts(agg_expr: Column, *partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy("day")
    return agg_expr.over(
        window.rangeBetween(Window.unboundedPreceding, -REDEMPTION_WINDOW_DAYS - 1)
    )


def _has_history(subject: str) -> Column:
    return reduce(
        and_, (F.col(column).isNotNull() for column in (*ENTITY_KEYS[subject], "day"))
    )


def _compute_hot_key_history(
    receipts: DataFrame, subject: str, hot_rows: int
) -> DataFrame:
    """Compute cumulative counts for hot keys, pre-aggregating so the window sees only one row per key and day."""
    key_cols = list(ENTITY_KEYS[subject])
    counts = _counts(subject)
    valid_df = filter_not_null(receipts, *key_cols, "day")
    hot_df = valid_df.join(
        find_hot_keys(valid_df, key_cols, hot_rows), key_cols, "left_semi"
    )
    daily_df = hot_df.groupBy(*key_cols, "day").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    running_totals = (
        F.coalesce(_over_matured_receipts(F.sum(name), *key_cols), F.lit(0)).alias(name)
        for name in counts
    )
    return materialize(daily_df.select(_key(key_cols), *running_totals))


def _fill_remaining_counts(
    df: DataFrame, entities: Sequence[str], num_tasks: int
) -> DataFrame:
    """Use window functions to compute the counts that the hot-key join left null.

    The ``lane`` column co-locates all rows of the coarsest entity that still needs counts, and salts the rest.
    """
    lane_exprs = []
    for entity in entities:
        needs_counts = _has_history(entity) & F.col(f"{entity}_receipts").isNull()
        lane_exprs.append(
            F.when(needs_counts, F.xxhash64(F.lit(entity), *ENTITY_KEYS[entity][1:]))
        )
    partitioned_df = df.withColumn("lane", F.coalesce(*lane_exprs, "run")).repartition(
        num_tasks, *ENTITY_KEYS[entities[0]], "lane"
    )
    counts = {
        name: F.when(
            _has_history(entity),
            F.coalesce(
                name, _over_matured_receipts(count, "lane", *ENTITY_KEYS[entity])
            ),
        )
        for entity in entities
        for name, count in _counts(entity).items()
    }
    return partitioned_df.withColumns(counts).drop("lane")
