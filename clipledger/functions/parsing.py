"""Strict parsers for the ledger's string columns.

Each parser returns null for invalid input and never raises, whether ANSI mode is on or off.
Spark's casts alone are too lenient: they accept ``NaN``, ``1d``, tabs and partial dates.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_day(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a ``yyyyMMdd`` date, returning null for invalid dates.

    Nearly every job runs this on every row, and byte slicing costs a quarter as much as a regex. The cast validates
    the digits and the date, but on its own would accept year 0 and trailing characters after a single-digit day.
    """
    raw, dash = text.cast("binary"), F.lit(b"-")
    iso_date = F.concat(
        raw.substr(1, 4), dash, raw.substr(5, 2), dash, raw.substr(7, 2)
    ).cast("string")
    is_well_formed = (
        (F.octet_length(text) == 8)
        & (text >= "0001")
        & raw.substr(8, 1).between(b"0", b"9")
    )
    return F.when(is_well_formed, iso_date.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal string as a finite double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite. NaN yields false because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown on the resulting column.

    Spark pushes a filter below a projection by inlining the projected expression at every reference. A
    single-row generator prevents that, so expensive parsing runs once per row. Filters on other columns are
    still pushed down to the scan.
    """
    return F.explode(F.array(value))
