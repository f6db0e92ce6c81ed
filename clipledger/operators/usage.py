"""Online coupon usage counts and rankings. A use is a row with both a coupon and a purchase date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.operators.events import filter_not_null
from clipledger.operators.ordering import REPORT_LENGTH, top_rows


def filter_coupon_uses(online_df: DataFrame) -> DataFrame:
    """Return the rows in which a coupon was used."""
    return filter_not_null(online_df, "coupon_id", "date_used")


def usage_counts(online_df: DataFrame) -> DataFrame:
    """Compute ``used_count`` for each coupon used at least once. Supports batch and streaming input."""
    return (
        filter_coupon_uses(online_df)
        .groupBy("coupon_id")
        .agg(F.count("*").alias("used_count"))
    )


def usage_sort_order() -> list[Column]:
    """Return the sort order for usage reports. Ties are broken by coupon id to keep results deterministic."""
    return [F.desc("used_count"), F.asc("coupon_id")]


def get_top_coupons(counts_df: DataFrame, limit: int = REPORT_LENGTH) -> DataFrame:
    """Return the top ``limit`` coupons from the output of ``usage_counts``, with their ranks."""
    return top_rows(counts_df, usage_sort_order(), limit).select(
        "place", "coupon_id", "used_count"
    )


def get_top_coupons_per_merchant(
    online_df: DataFrame, limit: int = REPORT_LENGTH
) -> DataFrame:
    """Return each merchant's most used coupons, with their share of all its coupon purchases.

    Merchant totals are joined after the top-N filter, when no merchant has more than ``limit`` rows.
    """
    uses_df = filter_not_null(filter_coupon_uses(online_df), "merchant_id")
    counts_df = uses_df.groupBy("merchant_id", "coupon_id").agg(
        F.count("*").alias("used_count")
    )
    totals_df = counts_df.groupBy("merchant_id").agg(F.sum("used_count").alias("total"))
    use_share = (F.col("used_count") / F.col("total")).alias("use_share")
    top_df = top_rows(counts_df, usage_sort_order(), limit, per="merchant_id")
    return top_df.join(totals_df, "merchant_id").select(
        "merchant_id", "place", "coupon_id", "used_count", use_share
    )
