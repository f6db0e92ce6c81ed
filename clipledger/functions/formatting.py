"""Value formatting for text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 6


def fixed_decimals(number: Column) -> Column:
    """Format ``number`` with exactly six decimal places, e.g. ``0.250000``."""
    return F.format_string(f"%.{DECIMALS}f", number)


def short_decimals(number: Column) -> Column:
    """Format ``number`` with one to six decimal places and no exponent, e.g. ``0.0``, ``0.25`` or ``0.000001``."""
    return F.regexp_replace(fixed_decimals(number), r"(?<=[0-9])0+\z", "")


def format_report_line(*values: Column | str) -> Column:
    """Join the values with single spaces, escaping line breaks so that each row stays on one line."""
    line = F.concat_ws(" ", *values)
    for character, escaped in (("\n", r"\n"), ("\r", r"\r")):
        line = F.replace(line, F.lit(character), F.lit(escaped))
    return line.alias("line")
