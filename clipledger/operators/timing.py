"""Distribution of in-store purchases within the month: early (days 1-10), mid (11-20) or late (21-31)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.days import MONTH_PARTS, in_month_part
from clipledger.functions.formatting import DECIMALS
from clipledger.operators.events import filter_not_null, get_purchases

USE_COUNT_COLUMNS = tuple(f"{part}_uses" for part in MONTH_PARTS)
USE_SHARE_COLUMNS = tuple(f"p_{part}" for part in MONTH_PARTS)


def coupon_time_counts(ledger_df: DataFrame) -> DataFrame:
    """Compute ``USE_COUNT_COLUMNS`` and ``total_used`` for each coupon with a valid use date.

    Supports batch and streaming input.
    """
    return _count_uses_by_month_part(
        filter_not_null(ledger_df, "coupon_id"), "coupon_id"
    )


def use_share_columns() -> list[Column]:
    """Build the ``USE_SHARE_COLUMNS`` expressions from the count columns.

    Each share is rounded independently, so they may not sum to exactly 1.
    """
    return [
        F.round(F.col(count_column) / F.col("total_used"), DECIMALS).alias(share_column)
        for count_column, share_column in zip(
            USE_COUNT_COLUMNS, USE_SHARE_COLUMNS, strict=True
        )
    ]


def coupon_time_shares(ledger_df: DataFrame) -> DataFrame:
    """Compute each coupon's early, mid and late usage shares, aggregated across all months."""
    return coupon_time_counts(ledger_df).select("coupon_id", *use_share_columns())


def merchant_time_shares(ledger_df: DataFrame) -> DataFrame:
    """Compute each merchant's early, mid and late purchase shares, with and without a coupon."""
    counts_df = _count_uses_by_month_part(
        filter_not_null(ledger_df, "merchant_id"), "merchant_id", "with_coupon"
    )
    return counts_df.select(
        "merchant_id",
        "with_coupon",
        F.col("total_used").alias("purchases"),
        *use_share_columns(),
    )


def _count_uses_by_month_part(ledger_df: DataFrame, *group_columns: str) -> DataFrame:
    count_exprs = [
        F.count_if(in_month_part(F.col("used_on"), part)).alias(f"{part}_uses")
        for part in MONTH_PARTS
    ]
    return (
        get_purchases(ledger_df)
        .groupBy(*group_columns)
        .agg(*count_exprs, F.count("*").alias("total_used"))
    )
