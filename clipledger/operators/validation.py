"""Column validation and type conversion for the in-store ledger, separating valid rows from rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.days import month_of
from clipledger.functions.discounts import is_valid_discount
from clipledger.functions.parsing import with_pushdown_barrier, parse_day, parse_number
from clipledger.functions.samples import sample_class

PARSERS = {"distance": parse_number, "date_received": parse_day, "date_used": parse_day}
UNKNOWN_MONTH = "none"


def is_malformed(column: str) -> Column:
    """Flag non-null values that fail the column's validation rule. An id only needs a non-space character."""
    value = F.col(column)
    if column in PARSERS:
        is_valid = PARSERS[column](value).isNotNull()
    elif column == "discount_rate":
        is_valid = is_valid_discount(value)
    else:
        is_valid = F.trim(value) != ""
    return value.isNotNull() & ~is_valid


def convert_columns(
    ledger_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse ``columns`` into their target types.

    Returns the converted rows and the rejected rows, in which at least one value failed to parse. Rejected rows
    keep their original values and list the invalid columns in ``failed_columns``.
    """
    parsed_struct = F.struct(
        *(PARSERS[column](F.col(column)).alias(column) for column in columns)
    )
    parsed_df = ledger_df.withColumn("_parsed", with_pushdown_barrier(parsed_struct))
    typed_columns = {column: F.col("_parsed")[column] for column in columns}
    failures = [
        F.when(F.col(column).isNotNull() & value.isNull(), column)
        for column, value in typed_columns.items()
    ]
    valid_df = parsed_df.filter(F.coalesce(*failures).isNull()).withColumns(
        typed_columns
    )
    rejected_df = parsed_df.filter(F.coalesce(*failures).isNotNull())
    failed_columns = F.array_compact(F.array(*failures))
    return valid_df.drop("_parsed"), rejected_df.withColumn(
        "failed_columns", failed_columns
    ).drop("_parsed")


def build_typed_ledger(ledger_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the distance and date columns, and return the typed rows and the rejected rows.

    Typed rows also include ``sample_class`` and ``ledger_month``.
    """
    valid_df, rejected_df = convert_columns(ledger_df, list(PARSERS))
    month = F.coalesce(
        month_of(F.coalesce("date_received", "date_used")), F.lit(UNKNOWN_MONTH)
    )
    return (
        valid_df.withColumns({"sample_class": sample_class(), "ledger_month": month}),
        rejected_df,
    )
