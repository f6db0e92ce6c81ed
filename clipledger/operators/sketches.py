"""Approximate metrics from mergeable sketches. Each scans its input once and shuffles only bounded-size summaries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.days import month_of
from clipledger.operators.events import filter_not_null, receipts
from clipledger.operators.usage import filter_coupon_uses
from clipledger.session import materialize

DELAY_QUANTILES = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}

# Number of intermediate groups in the two-stage merge of a table-wide sketch. A single-stage merge would make one
# task read a sketch from every input partition, and a large table has hundreds of thousands of them.
MERGE_GROUPS = 512


def estimate_merchant_reach(ledger: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate the distinct users who received each merchant's coupons, per month and overall (``all``).

    The overall estimate unions the monthly HyperLogLog sketches. Standard error is about 1.2% at the default
    precision. User IDs are hashed first because the sketch ignores empty strings.
    """
    monthly_sketches = (
        receipts(filter_not_null(ledger, "user_id", "merchant_id"))
        .groupBy("merchant_id", month_of(F.col("received_on")).alias("month"))
        .agg(
            F.count("*").alias("receipts"),
            F.hll_sketch_agg(F.xxhash64("user_id"), precision_bits).alias("users"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "ledger_month", F.explode(F.array("month", F.lit("all")))
        )
        .groupBy("merchant_id", "ledger_month")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_channel_overlap(
    online: DataFrame, ledger: DataFrame, precision_bits: int = 16
) -> DataFrame:
    """Estimate the distinct users online, in store, in either channel and in both.

    Standard error is about 0.4% at the default precision. The overlap is derived from the other three estimates
    by inclusion-exclusion.
    """

    def build_user_sketches(df: DataFrame, channel: str) -> DataFrame:
        sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision_bits).alias(channel)
        return filter_not_null(df, "user_id").groupBy(_merge_group()).agg(sketch)

    sketches = build_user_sketches(online, "online").unionByName(
        build_user_sketches(ledger, "offline"), allowMissingColumns=True
    )
    sketch_cols = {
        "online": F.col("online"),
        "offline": F.col("offline"),
        "either": F.coalesce("online", "offline"),
    }
    estimates = sketches.agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(f"{name}_users")
            for name, sketch in sketch_cols.items()
        )
    )
    channel_sum = F.col("online_users") + F.col("offline_users")
    clamped_union = F.greatest(
        "online_users", "offline_users", F.least("either_users", channel_sum)
    )
    return estimates.withColumn("either_users", clamped_union).withColumn(
        "both_users", channel_sum - F.col("either_users")
    )


def find_heavy_hitter_coupons(online: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all coupons with at least ``min_share`` of total uses, and none with less than half that share.

    Each merge group takes its top-k coupons from a frequent-items sketch. The sketch and ``k`` are sized to keep
    the error from estimated or omitted counts below ``min_share / 4``, so the reporting cutoff is ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(21 / min_share)
    k = math.ceil(8 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("coupon_id"), F.lit(k), F.lit(max_items_tracked)
    )
    grouped = filter_coupon_uses(online).groupBy(_merge_group())
    top_k_per_group = materialize(
        grouped.agg(top_k.alias("commonest"), F.count("*").alias("uses"))
    )
    total_uses = top_k_per_group.agg(F.sum("uses")).scalar().alias("total_uses")
    return (
        top_k_per_group.select(
            F.inline("commonest").alias("coupon_id", "uses"), total_uses
        )
        .groupBy("coupon_id")
        .agg(
            F.sum("uses").alias("approx_uses"), F.max("total_uses").alias("total_uses")
        )
        .filter(F.col("approx_uses") >= 0.75 * min_share * F.col("total_uses"))
    )


def delay_quantiles(ledger: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the ``DELAY_QUANTILES`` of days from coupon receipt to use, per merchant."""
    quantiles = F.percentile_approx(
        "delay_days", list(DELAY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        receipts(filter_not_null(ledger, "merchant_id", "date_used"))
        .filter(F.col("delay_days") >= 0)
        .groupBy("merchant_id")
        .agg(F.count("*").alias("uses"), quantiles.alias("quantiles"))
        .select("merchant_id", "uses", *quantile_cols)
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
