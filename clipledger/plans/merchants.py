"""Queries for merchant sample counts, rankings, trends and reach."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs import online_reports
from clipledger.model.segments import segment_merchants
from clipledger.operators import merchants, sketches, timing
from clipledger.operators.ordering import REPORT_LENGTH
from clipledger.plans import sql
from clipledger.session import new_scratch_path
from clipledger.sources import tables

CONSUMPTION_SQL = f"""
    SELECT merchant_id, {sql.SAMPLE_COUNTS} FROM {sql.ONLINE} WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""


def merchant_consumption_head10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample counts for the ten lowest merchant ids, as a preview of the online merchant table."""
    return (
        merchants.count_merchant_samples(tables.online_ledger(spark, data_dir))
        .orderBy("merchant_id")
        .limit(REPORT_LENGTH)
    )


MERCHANT_CONSUMPTION_HEAD10_SQL = f"{CONSUMPTION_SQL} ORDER BY merchant_id LIMIT 10"


def merchant_positive_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all online merchants by positive sample ratio."""
    return merchants.rank_merchants_by_ratio(
        merchants.count_merchant_samples(tables.online_ledger(spark, data_dir))
    )


MERCHANT_POSITIVE_RATIO_RANKING_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY pos_ratio DESC, pos_cnt DESC, merchant_id) AS place
    FROM (SELECT merchant_id, positive / (negative + normal + positive) AS pos_ratio, positive AS pos_cnt,
                 negative + normal + positive AS total_cnt
          FROM ({CONSUMPTION_SQL}))
    WHERE total_cnt > 0"""


def merchant_positive_ratio_top10(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the online merchant table, then return its top ten merchants by positive sample ratio."""
    output_dir = output_dir or new_scratch_path(spark, "positive-ratio")
    online_reports.save_merchant_table(
        tables.online_ledger(spark, data_dir), output_dir
    )
    return online_reports.run_positive_ratio(spark, output_dir).rows


MERCHANT_POSITIVE_RATIO_TOP10_SQL = f"""
    SELECT * EXCLUDE (place) FROM ({MERCHANT_POSITIVE_RATIO_RANKING_SQL}) WHERE place <= 10"""


def monthly_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten online merchants by positive sample ratio for each month."""
    return merchants.top_merchants_per_month(tables.online_ledger(spark, data_dir))


MONTHLY_TOP_MERCHANTS_SQL = f"""
    WITH counts AS (
        SELECT strftime({sql.parse_date("coalesce(date_used, date_received)")}, '%Y-%m') AS ledger_month, merchant_id,
               count(*) FILTER (coupon_id IS NOT NULL AND date_used IS NOT NULL) AS pos_cnt,
               count(*) FILTER (coupon_id IS NOT NULL OR date_used IS NOT NULL) AS total_cnt
        FROM {sql.ONLINE} GROUP BY 1, 2)
    SELECT ledger_month,
           row_number() OVER (PARTITION BY ledger_month
                              ORDER BY pos_cnt / total_cnt DESC, pos_cnt DESC, merchant_id)::INTEGER AS place,
           merchant_id, pos_cnt / total_cnt AS pos_ratio, pos_cnt, total_cnt
    FROM counts WHERE ledger_month IS NOT NULL AND merchant_id IS NOT NULL AND total_cnt > 0 QUALIFY place <= 10"""


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group online merchants into four segments by their mix of negative, normal and positive samples."""
    return segment_merchants(
        merchants.count_merchant_samples(tables.online_ledger(spark, data_dir))
    )


def merchant_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each in-store merchant's early-, mid- and late-month purchase shares, with and without a coupon."""
    return timing.merchant_time_shares(tables.offline_ledger(spark, data_dir))


MERCHANT_TIME_DISTRIBUTION_SQL = f"""
    SELECT merchant_id, coupon_id IS NOT NULL AS with_coupon, count(*) AS purchases, {sql.MONTH_SHARES}
    FROM {sql.DATED_LEDGER} WHERE merchant_id IS NOT NULL AND used_on IS NOT NULL GROUP BY 1, 2"""


def merchant_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-store samples by merchant and month, with subtotals and a grand total."""
    return merchants.monthly_consumption(tables.offline_ledger(spark, data_dir))


MERCHANT_MONTHLY_CONSUMPTION_SQL = f"""
    SELECT CASE WHEN merchant_id IS NOT NULL AND ledger_month IS NOT NULL THEN 'merchant_month'
                WHEN merchant_id IS NOT NULL THEN 'merchant'
                WHEN ledger_month IS NOT NULL THEN 'month' ELSE 'all' END AS rollup_level,
           merchant_id, ledger_month, {sql.SAMPLE_COUNTS}, positive / count(*) AS pos_ratio
    FROM (SELECT merchant_id, coupon_id, used_on AS date_used,
                 strftime(coalesce(used_on, received_on), '%Y-%m') AS ledger_month
          FROM {sql.DATED_LEDGER})
    WHERE merchant_id IS NOT NULL AND ledger_month IS NOT NULL AND (coupon_id IS NOT NULL OR date_used IS NOT NULL)
    GROUP BY CUBE (merchant_id, ledger_month) HAVING count(*) > 0"""


def merchant_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily in-store purchases per merchant, with the trailing seven-day share made with a coupon."""
    return merchants.daily_trend(tables.offline_ledger(spark, data_dir))


MERCHANT_DAILY_TREND_SQL = f"""
    WITH daily AS (
        SELECT merchant_id, used_on AS purchase_day, count(*) AS purchases, count(coupon_id) AS coupon_purchases
        FROM {sql.DATED_LEDGER} GROUP BY ALL)
    SELECT today.*, sum(week.purchases)::BIGINT AS purchases_7d,
           sum(week.coupon_purchases)::BIGINT AS coupon_purchases_7d,
           sum(week.coupon_purchases) / sum(week.purchases) AS coupon_share_7d
    FROM daily AS today JOIN daily AS week
      ON week.merchant_id = today.merchant_id AND today.purchase_day - week.purchase_day BETWEEN 0 AND 6
    GROUP BY ALL"""


def merchant_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount cost and required minimum spend of used coupons per in-store merchant and month."""
    return merchants.discount_cost(tables.offline_ledger(spark, data_dir))


MERCHANT_DISCOUNT_COST_SQL = f"""
    SELECT merchant_id, strftime(used_on, '%Y-%m') AS use_month, count(*) FILTER (priced) AS threshold_uses,
           coalesce(sum(manjian_reduction) FILTER (priced), 0) AS total_reduction,
           coalesce(sum(manjian_threshold) FILTER (priced), 0) AS minimum_spend,
           count(paid) AS rate_uses, avg(paid) AS mean_share_paid,
           count(*) - threshold_uses - rate_uses AS unpriced_uses
    FROM (SELECT *, {sql.DISCOUNT_TERMS}, manjian_threshold > 0 AND manjian_reduction IS NOT NULL AS priced,
                 {sql.parse_number("discount_rate")} AS paid
          FROM {sql.DATED_LEDGER})
    WHERE merchant_id IS NOT NULL AND coupon_id IS NOT NULL AND used_on IS NOT NULL GROUP BY 1, 2"""


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coupon recipients for each in-store merchant, per month and overall."""
    return sketches.estimate_merchant_reach(tables.offline_ledger(spark, data_dir))
