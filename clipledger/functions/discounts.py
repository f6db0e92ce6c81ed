"""Discount parsing and validation.

A discount is either a price multiplier (``0.88``) or a threshold offer, "manjian" (``60:12``: spend 60, get 12 off).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.parsing import parse_number

DISCOUNT_TERMS = (
    "is_manjian",
    "manjian_threshold",
    "manjian_reduction",
    "discount_rate_f",
)
FULL_PRICE = 1.0


def is_threshold_offer(discount: Column) -> Column:
    """Return whether ``discount`` contains a colon; false for null."""
    return discount.isNotNull() & discount.contains(":")


def is_valid_discount(discount: Column) -> Column:
    """Return whether ``discount`` is a single number or exactly two colon-separated numbers."""
    threshold = _get_discount_part(discount, 1)
    reduction = _get_discount_part(discount, 2)
    has_no_extra_parts = F.substring_index(discount, ":", 2) == discount
    is_numeric_pair = (
        has_no_extra_parts
        & parse_number(threshold).isNotNull()
        & parse_number(reduction).isNotNull()
    )
    return F.when(is_threshold_offer(discount), is_numeric_pair).otherwise(
        parse_number(discount).isNotNull()
    )


def with_discount_terms(df: DataFrame) -> DataFrame:
    """Add the ``DISCOUNT_TERMS`` columns parsed from ``discount_rate``.

    The threshold and reduction are 0 for non-threshold offers and null when malformed. ``discount_rate_f``
    is the price multiplier; it is not clamped and defaults to ``FULL_PRICE`` when it cannot be derived.
    """
    discount = F.col("discount_rate")
    has_min_spend = is_threshold_offer(discount)
    spend = F.col("manjian_threshold")
    reduction = F.col("manjian_reduction")
    multiplier = F.when(~has_min_spend, parse_number(discount)).when(
        spend > 0, F.try_divide(spend - reduction, spend)
    )
    threshold_columns = {
        "is_manjian": has_min_spend.cast("double"),
        "manjian_threshold": F.when(
            has_min_spend, parse_number(F.col("_spend"))
        ).otherwise(0.0),
        "manjian_reduction": F.when(
            has_min_spend, parse_number(F.col("_off"))
        ).otherwise(0.0),
    }
    return (
        df.withColumns(
            {
                "_spend": _get_discount_part(discount, 1),
                "_off": _get_discount_part(discount, 2),
            }
        )
        .withColumns(threshold_columns)
        .withColumn("discount_rate_f", F.coalesce(multiplier, F.lit(FULL_PRICE)))
        .drop("_spend", "_off")
    )


def _get_discount_part(discount: Column, position: int) -> Column:
    return F.substring_index(F.substring_index(discount, ":", position), ":", -1)
