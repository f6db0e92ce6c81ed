"""Date bucketing expressions. They operate on dates only, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive day-of-month range for each part of the month.
MONTH_PARTS = {"early": (1, 10), "mid": (11, 20), "late": (21, 31)}


def in_month_part(day: Column, part: str) -> Column:
    """Return whether ``day`` falls in the given part of its month."""
    return F.dayofmonth(day).between(*MONTH_PARTS[part])


def month_of(day: Column) -> Column:
    """Return the month of ``day`` as ``yyyy-MM``."""
    return day.cast("string").substr(1, 7)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")
