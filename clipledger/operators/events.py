"""Extract coupon receipt and purchase events from the in-store ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.parsing import with_pushdown_barrier, parse_day
from clipledger.functions.samples import within_window


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the file scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def receipts(ledger: DataFrame) -> DataFrame:
    """Return rows with a coupon and a valid receipt date.

    Adds ``received_on``, ``delay_days`` (days until the purchase, null without a valid purchase date) and
    ``redeemed`` (whether the coupon was used within the redemption window).
    """
    return (
        _filter_valid_dates(
            filter_not_null(ledger, "coupon_id"), "date_received", "received_on"
        )
        .withColumn(
            "delay_days", F.datediff(parse_day(F.col("date_used")), "received_on")
        )
        .withColumn("redeemed", within_window(F.col("delay_days")))
    )


def get_purchases(ledger: DataFrame) -> DataFrame:
    """Return rows with a valid purchase date, adding ``used_on`` and ``with_coupon``."""
    return _filter_valid_dates(ledger, "date_used", "used_on").withColumn(
        "with_coupon", F.col("coupon_id").isNotNull()
    )


def _filter_valid_dates(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return filter_not_null(
        filter_not_null(df, input_col).withColumn(
            output_col, with_pushdown_barrier(parse_day(F.col(input_col)))
        ),
        output_col,
    )
