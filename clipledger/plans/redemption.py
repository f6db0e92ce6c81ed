"""Redemption queries for offline (in-store) coupons."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.operators import redemption, sketches
from clipledger.plans import sql
from clipledger.sources import tables


def coupon_redemption_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts per coupon that were redeemed within 15 days, used outside that window, or never used."""
    return redemption.coupon_outcomes(tables.offline_ledger(spark, data_dir))


COUPON_REDEMPTION_OUTCOMES_SQL = f"""
    SELECT coupon_id, count(*) AS receipts, count(DISTINCT user_id) AS receivers,
           count(*) FILTER (redeemed) AS redeemed, count(*) FILTER (delay_days > 15) AS used_late,
           count(*) FILTER (delay_days < 0) AS used_early, count(*) FILTER (used_on IS NULL) AS unused,
           avg(redeemed::INTEGER) AS redemption_rate, avg(delay_days) FILTER (redeemed) AS mean_delay
    FROM {sql.RECEIPTS} GROUP BY coupon_id"""


def redemption_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed discount terms and redemption rate for each ``discount_rate`` value."""
    return redemption.by_discount(tables.offline_ledger(spark, data_dir))


REDEMPTION_BY_DISCOUNT_SQL = f"""
    SELECT discount_rate, {sql.DISCOUNT_TERMS}, receipts, redeemed, redemption_rate
    FROM (SELECT discount_rate, {sql.REDEMPTION_COUNTS} FROM {sql.RECEIPTS} GROUP BY discount_rate)"""


def redemption_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute redemption rates by discount kind, distance band and weekday of receipt, with all subtotals."""
    return redemption.rate_cube(tables.offline_ledger(spark, data_dir))


REDEMPTION_RATE_CUBE_SQL = f"""
    SELECT coalesce(kind, 'all') AS discount_kind, coalesce(band, 'all') AS distance_band,
           coalesce(dow, 'all') AS recv_dow, {sql.REDEMPTION_COUNTS}
    FROM (SELECT redeemed, if(contains(discount_rate, ':'), 'threshold', 'other') AS kind,
                 coalesce(whole::VARCHAR, 'unknown') AS band, (dayofweek(received_on) + 1)::VARCHAR AS dow
          FROM {sql.RECEIPTS} LEFT JOIN range(11) AS bands(whole) ON whole = {sql.parse_number("distance")})
    GROUP BY CUBE (kind, band, dow) HAVING count(*) > 0"""


def redemption_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from receipt to use, and the share of uses in the 15-day label window."""
    return redemption.delay_distribution(tables.offline_ledger(spark, data_dir))


REDEMPTION_DELAY_DISTRIBUTION_SQL = f"""
    SELECT delay_days, uses, uses / sum(uses) OVER () AS use_share,
           sum(uses) OVER (ORDER BY delay_days) / sum(uses) OVER () AS cumulative_share,
           delay_days BETWEEN 0 AND 15 AS in_label_window
    FROM (SELECT delay_days, count(*) AS uses FROM {sql.RECEIPTS} WHERE used_on IS NOT NULL GROUP BY delay_days)"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days from receipt to use for each merchant."""
    return sketches.delay_quantiles(tables.offline_ledger(spark, data_dir))


def receipt_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cumulative redemption over the 15-day window for each weekly receipt cohort."""
    return redemption.cohort_curves(tables.offline_ledger(spark, data_dir))


RECEIPT_COHORT_CURVES_SQL = f"""
    SELECT date_trunc('week', received_on)::DATE AS week_start, days_since::INTEGER AS days_since,
           count(*) AS receipts, count(*) FILTER (redeemed AND delay_days <= days_since) AS redeemed_so_far,
           redeemed_so_far / receipts AS redeemed_share
    FROM (SELECT *, unnest(range(16)) AS days_since FROM {sql.RECEIPTS}) GROUP BY 1, 2"""


def open_coupons_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outstanding coupons per merchant and day."""
    return redemption.open_coupons(tables.offline_ledger(spark, data_dir))


OPEN_COUPONS_BY_DAY_SQL = f"""
    SELECT merchant_id, received_on + age::INTEGER AS open_day, count(*) AS open_coupons,
           count(*) FILTER (age = 0) AS received_today,
           count(*) FILTER (redeemed AND age = delay_days) AS redeemed_today
    FROM (SELECT *, unnest(generate_series(0, if(redeemed, delay_days, 15))) AS age FROM {sql.RECEIPTS})
    WHERE merchant_id IS NOT NULL GROUP BY 1, 2"""


def coupon_distance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per coupon, using proximity to the merchant as the redemption score."""
    return redemption.distance_auc(tables.offline_ledger(spark, data_dir))


COUPON_DISTANCE_AUC_SQL = f"""
    WITH scored AS (
        SELECT coupon_id, redeemed, -{sql.parse_number("distance")} AS score FROM {sql.RECEIPTS} WHERE score IS NOT NULL)
    SELECT * FROM ({sql.auc("scored", "coupon_id")}) WHERE positives > 0 AND negatives > 0"""
