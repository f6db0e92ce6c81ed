"""Queries for cross-channel user activity and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.operators import customers, sketches
from clipledger.plans import sql
from clipledger.sources import tables


def user_channel_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's negative, normal and positive samples, online and in store."""
    return customers.channel_consumption(
        tables.online_ledger(spark, data_dir), tables.offline_ledger(spark, data_dir)
    )


USER_CHANNEL_CONSUMPTION_SQL = f"""
    SELECT user_id, coalesce(web.negative, 0) AS online_negative, coalesce(web.normal, 0) AS online_normal,
           coalesce(web.positive, 0) AS online_positive, coalesce(shop.negative, 0) AS offline_negative,
           coalesce(shop.normal, 0) AS offline_normal, coalesce(shop.positive, 0) AS offline_positive
    FROM (SELECT user_id, {sql.SAMPLE_COUNTS} FROM {sql.ONLINE} GROUP BY user_id) AS web
    FULL JOIN (SELECT user_id, {sql.SAMPLE_COUNTS} FROM offline_ledger GROUP BY user_id) AS shop USING (user_id)
    WHERE user_id IS NOT NULL"""


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users online, in store, in either channel and in both."""
    return sketches.estimate_channel_overlap(
        tables.online_ledger(spark, data_dir), tables.offline_ledger(spark, data_dir)
    )


def redemption_by_online_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-store redemption rates, segmented by users' online coupon habits."""
    return customers.redemption_by_habit(
        tables.online_ledger(spark, data_dir), tables.offline_ledger(spark, data_dir)
    )


REDEMPTION_BY_ONLINE_HABIT_SQL = f"""
    WITH habits AS (SELECT user_id, {sql.SAMPLE_COUNTS} FROM {sql.ONLINE} GROUP BY user_id)
    SELECT CASE WHEN positive > 0 THEN 'coupon_buyer' WHEN normal > 0 THEN 'buyer'
                WHEN negative > 0 THEN 'collector' ELSE 'none' END AS online_habit,
           count(DISTINCT user_id) AS receivers, {sql.REDEMPTION_COUNTS}
    FROM {sql.RECEIPTS} LEFT JOIN habits USING (user_id) WHERE user_id IS NOT NULL GROUP BY 1"""


def redemption_by_prior_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute redemption rates by the user's number of prior purchase days at the merchant."""
    return customers.redemption_by_familiarity(tables.offline_ledger(spark, data_dir))


REDEMPTION_BY_PRIOR_PURCHASES_SQL = f"""
    SELECT prior_purchase_days, {sql.REDEMPTION_COUNTS}
    FROM (SELECT redeemed,
                 (SELECT count(DISTINCT past.used_on) FROM {sql.DATED_LEDGER} AS past
                  WHERE past.user_id = receipt.user_id AND past.merchant_id = receipt.merchant_id
                    AND past.used_on < receipt.received_on) AS prior_purchase_days
          FROM {sql.RECEIPTS} AS receipt WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL)
    GROUP BY prior_purchase_days"""


def repeat_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's repeat purchase rates after purchases with and without a coupon."""
    return customers.return_rates(tables.offline_ledger(spark, data_dir))


REPEAT_PURCHASE_RATES_SQL = f"""
    WITH visit AS (
        SELECT user_id, merchant_id, used_on, count(coupon_id) > 0 AS with_coupon FROM {sql.DATED_LEDGER}
        WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND used_on IS NOT NULL GROUP BY ALL)
    SELECT merchant_id, with_coupon, count(*) AS visits, count(*) FILTER (followed) AS followed_visits,
           followed_visits / visits AS return_rate
    FROM (SELECT *, EXISTS (FROM visit AS later
                            WHERE later.user_id = visit.user_id AND later.merchant_id = visit.merchant_id
                              AND later.used_on - visit.used_on BETWEEN 1 AND 15) AS followed
          FROM visit)
    GROUP BY merchant_id, with_coupon"""
