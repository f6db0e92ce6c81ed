"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.operators import audits, corrections
from clipledger.plans import sql
from clipledger.sources import tables
from clipledger.sources.schemas import ONLINE_HEADER


def online_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the jobs reject in each online file, by rejection reason."""
    return audits.audit_online_files(tables.online_lines(spark, data_dir))


ONLINE_FILE_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (is_header) AS header_lines,
           count(*) FILTER (fields < 7) AS short_lines,
           count(*) FILTER (NOT is_header AND fields >= 7 AND merchant_id IS NULL) AS bad_merchant_lines,
           count(*) FILTER (fields >= 7 AND merchant_id IS NOT NULL) AS good_lines,
           count(*) FILTER (fields > 7) AS extra_field_lines
    FROM (SELECT file_name, line = '{ONLINE_HEADER}' AS is_header, len(string_split(line, ',')) AS fields,
                 {sql.parse_integer("split_part(line, ',', 2)")} AS merchant_id
          FROM online_lines)
    GROUP BY file_name"""


def offline_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and malformed values per model input column, before they are imputed with defaults."""
    ledger_df = tables.offline_ledger(spark, data_dir)
    unlabelled_df = tables.offline_unlabelled(spark, data_dir)
    return audits.audit_offline_values(
        {"offline_ledger": ledger_df, "offline_unlabelled": unlabelled_df}
    )


_VALIDATION_RULES = {
    "user_id": "trim(user_id, ' ') <> ''",
    "merchant_id": "trim(merchant_id, ' ') <> ''",
    "coupon_id": "trim(coupon_id, ' ') <> ''",
    "discount_rate": f"""len(string_split(discount_rate, ':')) <= 2
        AND list_bool_and([{sql.parse_number("piece")} IS NOT NULL FOR piece IN string_split(discount_rate, ':')])""",
    "distance": f"{sql.parse_number('distance')} IS NOT NULL",
    "date_received": f"{sql.parse_date('date_received')} IS NOT NULL",
    "date_used": f"{sql.parse_date('date_used')} IS NOT NULL",
}

OFFLINE_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count({column}) FILTER (NOT ({rule})) AS malformed_count
        FROM {table}"""
    for table in ("offline_ledger", "offline_unlabelled")
    for column, rule in _VALIDATION_RULES.items()
    if (table, column) != ("offline_unlabelled", "date_used")
)


def repeated_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with duplicate records, which inflate every count, and report where the duplicates conflict."""
    return audits.find_duplicate_bookings(tables.offline_ledger(spark, data_dir))


REPEATED_RECEIPTS_SQL = f"""
    SELECT user_id, merchant_id, coupon_id, date_received, count(*) AS bookings,
           count(DISTINCT [discount_rate, distance, date_used]) AS variants,
           count(*) FILTER (redeemed) AS redeemed_bookings
    FROM {sql.RECEIPTS} WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def late_report_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels changed by late-arriving reports per month, to measure label noise in the uncorrected ledger."""
    return corrections.count_label_changes(
        tables.offline_ledger(spark, data_dir), tables.offline_updates(spark, data_dir)
    )


LATE_REPORT_LABEL_CHANGES_SQL = f"""
    WITH report AS (
        SELECT *, {sql.parse_date("date_received")} AS day,
               coalesce({sql.parse_date("date_used")} - day BETWEEN 0 AND 15, false) AS in_time
        FROM {sql.LATEST_REPORTS})
    SELECT strftime(day, '%Y-%m') AS ledger_month, count(redeemed) AS reported_bookings,
           count(*) FILTER (in_time AND NOT redeemed) AS newly_redeemed,
           count(*) FILTER (redeemed AND NOT in_time) AS no_longer_redeemed,
           count(*) FILTER (redeemed IS NULL) AS added_receipts
    FROM report LEFT JOIN {sql.RECEIPTS} USING (user_id, merchant_id, coupon_id, date_received)
    WHERE day IS NOT NULL GROUP BY 1"""
