"""Expressions for classifying ledger rows, aggregating sample counts and checking the redemption window."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_CLASSES = ("negative", "normal", "positive")
REDEMPTION_WINDOW_DAYS = 15


def sample_class_conditions() -> dict[str, Column]:
    """Return the condition for each sample class, based on whether ``coupon_id`` and ``date_used`` are null.

    Negative is a coupon without a purchase, normal is a purchase without a coupon, and positive has both.
    """
    has_coupon = F.col("coupon_id").isNotNull()
    has_purchase = F.col("date_used").isNotNull()
    return {
        "negative": has_coupon & ~has_purchase,
        "normal": ~has_coupon & has_purchase,
        "positive": has_coupon & has_purchase,
    }


def sample_class() -> Column:
    """Return the name of the row's sample class, or ``neither`` if none matches."""
    return F.coalesce(
        *(F.when(cond, name) for name, cond in sample_class_conditions().items()),
        F.lit("neither")
    )


def sample_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the rows in each sample class."""
    return [
        F.count_if(cond).alias(name) for name, cond in sample_class_conditions().items()
    ]


def sample_sum_aggs() -> list[Column]:
    """Return aggregate expressions that sum the counts produced by ``sample_count_aggs``."""
    return [F.sum(name).alias(name) for name in SAMPLE_CLASSES]


def sample_total() -> Column:
    """Return the sum of a row's negative, normal and positive counts."""
    return F.col("negative") + F.col("normal") + F.col("positive")


def positive_ratio() -> Column:
    """Return the ratio of positive samples to all classified samples, or null if the total is zero."""
    return F.try_divide("positive", sample_total())


def within_window(delay_days: Column) -> Column:
    """Return whether the delay from coupon receipt to use is within the redemption window; false for null."""
    return delay_days.isNotNull() & delay_days.between(0, REDEMPTION_WINDOW_DAYS)
