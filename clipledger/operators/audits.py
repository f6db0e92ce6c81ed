"""Data quality audits for input records that the jobs would otherwise silently drop, default or double-count."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.parsing import parse_integer
from clipledger.operators.events import filter_not_null, receipts
from clipledger.operators.redemption import redemption_count_aggs
from clipledger.operators.validation import is_malformed
from clipledger.sources import online
from clipledger.sources.schemas import ONLINE_COLUMNS, RECEIPT_KEY, RECEIPT_STATE


def audit_online_files(lines: DataFrame) -> DataFrame:
    """Count each online file's lines by validation status (first failed check), plus lines with extra fields."""
    status = (
        F.when(online.is_header(), "header")
        .when(online.is_short(), "short")
        .when(parse_integer(online.field("merchant_id")).isNull(), "bad_merchant")
        .otherwise("good")
    )
    statuses = ("header", "short", "bad_merchant", "good")
    return (
        online.with_fields(lines)
        .withColumn("verdict", status)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(F.col("verdict") == name).alias(f"{name}_lines")
                for name in statuses
            ),
            F.count_if(F.size("fields") > len(ONLINE_COLUMNS)).alias(
                "extra_field_lines"
            ),
        )
    )


def audit_offline_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and malformed values per column of the given in-store tables, scanning each table once."""
    return reduce(
        DataFrame.unionByName,
        (_audit_table_values(name, df) for name, df in tables.items()),
    )


def find_duplicate_bookings(ledger: DataFrame) -> DataFrame:
    """Return receipt keys with multiple ledger rows, with the number of distinct states in ``variants``."""
    bookings = receipts(filter_not_null(ledger, "user_id", "merchant_id"))
    return (
        bookings.groupBy(*RECEIPT_KEY, *RECEIPT_STATE)
        .agg(*redemption_count_aggs())
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.sum("receipts").alias("bookings"),
            F.count("*").alias("variants"),
            F.sum("redeemed").alias("redeemed_bookings"),
        )
        .filter(F.col("bookings") > 1)
    )


def _audit_table_values(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_if(is_malformed(column)).alias("malformed_count"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))
