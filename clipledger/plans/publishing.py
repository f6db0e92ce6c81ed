"""Queries that write an output and return the written data. ``output_dir`` defaults to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.jobs import loading, online_reports
from clipledger.jobs.late_reports import StoredLedger, StoredTimeCounts
from clipledger.plans import sql
from clipledger.plans.coupons import COUPON_USAGE_TOP10_SQL
from clipledger.plans.merchants import (
    MERCHANT_CONSUMPTION_HEAD10_SQL,
    MERCHANT_POSITIVE_RATIO_RANKING_SQL,
)
from clipledger.session import new_scratch_path
from clipledger.sources import tables


def summary_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three ten-line summary reports for the online ledger and return their lines."""
    online_df = tables.online_ledger(spark, data_dir)
    return online_reports.run_summaries(
        online_df, output_dir or new_scratch_path(spark, "summaries")
    ).rows


SUMMARY_REPORT_LINES_SQL = f"""
    SELECT 'usage_top10' AS report_name, place AS line_no, concat_ws(' ', coupon_id, used_count) AS line
    FROM ({COUPON_USAGE_TOP10_SQL})
    UNION ALL
    SELECT 'consumption_head10', row_number() OVER (ORDER BY merchant_id)::INTEGER,
           concat_ws(' ', merchant_id, negative, normal, positive)
    FROM ({MERCHANT_CONSUMPTION_HEAD10_SQL})
    UNION ALL
    SELECT 'ratio_top10', place::INTEGER, concat_ws(' ', merchant_id, pos_ratio::DECIMAL(7, 6), pos_cnt, total_cnt)
    FROM ({MERCHANT_POSITIVE_RATIO_RANKING_SQL}) WHERE place <= 10"""


def offline_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the offline ledger as gzip CSV and return the rows read back from the exported files."""
    ledger_df = tables.offline_ledger(spark, data_dir)
    return loading.export_offline(
        ledger_df, output_dir or new_scratch_path(spark, "csv-export")
    ).rows


OFFLINE_CSV_EXPORT_SQL = "SELECT nullif(COLUMNS(*), 'null') FROM offline_ledger"


def offline_typed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid offline rows to a typed table partitioned by month, quarantine the rest, and return the table."""
    ledger_df = tables.offline_ledger(spark, data_dir)
    return loading.store_typed_ledger(
        ledger_df, output_dir or new_scratch_path(spark, "typed-ledger")
    ).rows


OFFLINE_TYPED_TABLE_SQL = f"""
    SELECT user_id, merchant_id, coupon_id, discount_rate, band AS distance, received_on AS date_received,
           used_on AS date_used,
           CASE WHEN coupon_id IS NULL THEN if(used_on IS NULL, 'neither', 'normal')
                ELSE if(used_on IS NULL, 'negative', 'positive') END AS sample_class,
           coalesce(strftime(coalesce(received_on, used_on), '%Y-%m'), 'none') AS ledger_month
    FROM (SELECT *, {sql.parse_number("distance")} AS band FROM {sql.DATED_LEDGER}) AS raw
    WHERE (raw.distance IS NULL) = (band IS NULL) AND (raw.date_received IS NULL) = (received_on IS NULL)
      AND (raw.date_used IS NULL) = (used_on IS NULL)"""


def receipt_late_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the offline ledger, upsert the late-arriving updates, and return the updated ledger."""
    stored_ledger = StoredLedger(
        spark, output_dir or new_scratch_path(spark, "stored-ledger")
    )
    stored_ledger.create(tables.offline_ledger(spark, data_dir))
    stored_ledger.apply(tables.offline_updates(spark, data_dir))
    return stored_ledger.read()


RECEIPT_LATE_UPSERT_SQL = f"""
    SELECT user_id, merchant_id, coupon_id,
           if(update_id IS NULL, booked.discount_rate, report.discount_rate) AS discount_rate,
           if(update_id IS NULL, booked.distance, report.distance) AS distance, date_received,
           if(update_id IS NULL, booked.date_used, report.date_used) AS date_used, update_id
    FROM offline_ledger AS booked
    FULL JOIN {sql.LATEST_REPORTS} AS report USING (user_id, merchant_id, coupon_id, date_received)"""


def coupon_time_counts_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store early-, mid- and late-month usage counts per coupon, apply late-arriving updates, and return the result."""
    ledger_df = tables.offline_ledger(spark, data_dir)
    stored_counts = StoredTimeCounts(
        spark, output_dir or new_scratch_path(spark, "time-counts")
    )
    stored_counts.create(ledger_df)
    stored_counts.apply(ledger_df, tables.offline_updates(spark, data_dir))
    return stored_counts.read()


COUPON_TIME_COUNTS_REFRESH_SQL = f"""
    SELECT coupon_id, count(*) FILTER (day(used_on) <= 10) AS early_uses,
           count(*) FILTER (day(used_on) BETWEEN 11 AND 20) AS mid_uses,
           count(*) FILTER (day(used_on) >= 21) AS late_uses, count(*) AS total_used
    FROM (SELECT coupon_id, {sql.parse_date("date_used")} AS used_on FROM ({RECEIPT_LATE_UPSERT_SQL}))
    WHERE coupon_id IS NOT NULL AND used_on IS NOT NULL GROUP BY coupon_id"""
