"""Queries for coupon usage frequency and timing."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.operators import sketches, timing, usage
from clipledger.plans import sql
from clipledger.sources import tables


def coupon_usage_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used online coupons."""
    return usage.get_top_coupons(
        usage.usage_counts(tables.online_ledger(spark, data_dir))
    )


USAGE_COUNTS_SQL = f"""
    SELECT coupon_id, count(*) AS used_count FROM {sql.ONLINE}
    WHERE coupon_id IS NOT NULL AND date_used IS NOT NULL GROUP BY coupon_id"""

COUPON_USAGE_TOP10_SQL = f"""
    SELECT row_number() OVER (ORDER BY used_count DESC, coupon_id)::INTEGER AS place, *
    FROM ({USAGE_COUNTS_SQL}) QUALIFY place <= 10"""


def top_coupons_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each online merchant's ten most used coupons and their share of its coupon purchases."""
    return usage.get_top_coupons_per_merchant(tables.online_ledger(spark, data_dir))


TOP_COUPONS_PER_MERCHANT_SQL = f"""
    SELECT merchant_id,
           row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, coupon_id)::INTEGER AS place,
           coupon_id, count(*) AS used_count, count(*) / sum(count(*)) OVER (PARTITION BY merchant_id) AS use_share
    FROM {sql.ONLINE} WHERE merchant_id IS NOT NULL AND coupon_id IS NOT NULL AND date_used IS NOT NULL
    GROUP BY merchant_id, coupon_id QUALIFY place <= 10"""


def coupon_time_distribution_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each in-store coupon's early-, mid- and late-month usage shares and its total usage count."""
    counts_df = timing.coupon_time_counts(tables.offline_ledger(spark, data_dir))
    return counts_df.select("coupon_id", *timing.use_share_columns(), "total_used")


COUPON_TIME_DISTRIBUTION_TOTAL_SQL = f"""
    SELECT coupon_id, {sql.MONTH_SHARES}, count(*) AS total_used
    FROM {sql.DATED_LEDGER} WHERE coupon_id IS NOT NULL AND used_on IS NOT NULL GROUP BY coupon_id"""


def approx_heavy_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter online coupons (at least 0.1% of all uses), with estimated counts."""
    return sketches.find_heavy_hitter_coupons(tables.online_ledger(spark, data_dir))
