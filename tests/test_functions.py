"""Test the ledger's column functions against hard-coded results. Malformed values are synthetic."""

import math
import re
from datetime import date
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipledger.functions.days import MONTH_PARTS, in_month_part, month_of, week_start
from clipledger.functions.discounts import (
    DISCOUNT_TERMS,
    is_valid_discount,
    with_discount_terms,
)
from clipledger.functions.formatting import (
    fixed_decimals,
    format_report_line,
    short_decimals,
)
from clipledger.functions.parsing import parse_day, parse_integer, parse_number
from clipledger.functions.samples import sample_class, within_window
from tests.helpers import session_settings, to_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(to_tuples(df.select("value", column_fn(F.col("value")))))


def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark, either_mode):
    valid = {
        "20160521": date(2016, 5, 21),
        "20160229": date(2016, 2, 29),
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20150229",
        "20161301",
        "20160431",
        "2016052",
        "201605211",
        "20160521 ",
        "20160521\n",
        "2016-5-1",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "00000101", "+2016052", "２０１６０５２１", "", None]
    )
    assert evaluate(spark, parse_day, expected) == expected


def test_parse_integer_accepts_only_32_bit_integers(spark, either_mode):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+12": 12,
        "000000000000012": 12,
        "-1": -1,
        "-2147483648": -(2**31),
    }
    expected = valid | dict.fromkeys(
        ["2147483648", "12.0", "1_000", "\t12", "1 2", '"12"', "１２", "+", "", None]
    )
    assert evaluate(spark, parse_integer, expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark, either_mode):
    valid = {
        "4": 4.0,
        " 4.0 ": 4.0,
        "-.5": -0.5,
        "5.": 5.0,
        "+8.5e-1": 0.85,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "1e999",
        "9" * 400,
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "0,9",
        "３",
        "3\n",
        ".",
        "1e",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_number, expected) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789 +-.eE", max_size=7), min_size=200, max_size=300, unique=True
    )
)
def test_parse_number_matches_python_float(spark, texts):
    def parse_float_or_none(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, parse_number, texts) == {
        text: parse_float_or_none(text) for text in texts
    }


def parse_date_or_none(text):
    match = re.fullmatch("([0-9]{4})([0-9]{2})([0-9]{2})", text)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def test_parse_day_matches_python_for_every_month_and_day(spark):
    years = (0, 1, 1900, 2000, 9999)
    texts = [
        f"{year:04}{month:02}{day:02}"
        for year, month, day in product(years, range(14), range(33))
    ]
    assert evaluate(spark, parse_day, texts) == {
        text: parse_date_or_none(text) for text in texts
    }


def test_parse_day_rejects_non_digit_characters(spark, either_mode):
    texts = {"201601é", "20160券", "2016é01"}
    for positions, chars in product(
        combinations(range(8), 3), product("1 T-+\n", repeat=3)
    ):
        replacements = dict(zip(positions, chars, strict=True))
        texts.add(
            "".join(
                replacements.get(position, digit)
                for position, digit in enumerate("20161111")
            )
        )
    assert evaluate(spark, parse_day, texts) == {
        text: parse_date_or_none(text) for text in texts
    }


def test_discount_terms(spark, either_mode):
    expected = {
        "0.95": (0.0, 0.0, 0.0, 0.95),
        "150:20": (1.0, 150.0, 20.0, 130 / 150),
        " 60 : 12 ": (1.0, 60.0, 12.0, 0.8),
        "fixed": (0.0, 0.0, 0.0, 1.0),
        None: (0.0, 0.0, 0.0, 1.0),
        "0:5": (1.0, 0.0, 5.0, 1.0),
        "-25:5": (1.0, -25.0, 5.0, 1.0),
        "30:": (1.0, 30.0, None, 1.0),
        ":": (1.0, None, None, 1.0),
        "abc:3": (1.0, None, 3.0, 1.0),
        "1:2:3": (1.0, 1.0, 2.0, -1.0),
        "80：10": (0.0, 0.0, 0.0, 1.0),
    }
    terms_df = with_discount_terms(
        spark.createDataFrame(pa.table({"discount_rate": list(expected)}))
    )
    assert {
        row[0]: row[1:]
        for row in to_tuples(terms_df.select("discount_rate", *DISCOUNT_TERMS))
    } == expected


def test_valid_discount_has_one_or_two_numbers(spark, either_mode):
    expected = dict.fromkeys([".9", "0:4", " 6 : 1 "], True) | dict.fromkeys(
        ["", "40:", ":6", "9:12:2", "0,9"], False
    )
    assert evaluate(spark, is_valid_discount, expected) == expected


def test_within_window_bounds_are_inclusive(spark):
    expected = {-1: False, 0: True, 15: True, 16: False, None: False}
    assert evaluate(spark, within_window, expected) == expected


def test_sample_classes(spark):
    df = spark.createDataFrame(
        pa.table(
            {"coupon_id": ["", None, "c", None], "date_used": [None, "", "x", None]}
        )
    )
    assert to_tuples(df.select(sample_class())) == [
        ("negative",),
        ("normal",),
        ("positive",),
        ("neither",),
    ]


def test_month_part_boundaries(spark):
    def matching_month_parts(day):
        return F.concat_ws(
            "+", *(F.when(in_month_part(day, name), name) for name in MONTH_PARTS)
        )

    part_by_day = {
        1: "early",
        10: "early",
        11: "mid",
        20: "mid",
        21: "late",
        31: "late",
    }
    expected = {date(2016, 5, day): name for day, name in part_by_day.items()}
    assert evaluate(spark, matching_month_parts, expected) == expected


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "America/Sao_Paulo"])
def test_weeks_and_months_ignore_session_time_zone(spark, zone):
    sunday = date(2016, 1, 3)
    monday = date(2016, 2, 1)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, week_start, [sunday, monday]) == {
            sunday: date(2015, 12, 28),
            monday: monday,
        }
        assert evaluate(spark, month_of, [sunday, monday]) == {
            sunday: "2016-01",
            monday: "2016-02",
        }


def test_decimal_formatting_avoids_scientific_notation(spark):
    assert evaluate(spark, fixed_decimals, [0.25, 2 / 3]) == {
        0.25: "0.250000",
        2 / 3: "0.666667",
    }
    expected = {
        0.0: "0.0",
        1.0: "1.0",
        0.25: "0.25",
        0.0005: "0.0005",
        1e-6: "0.000001",
        0.100001: "0.100001",
    }
    assert evaluate(spark, short_decimals, expected) == expected


def test_format_report_line_escapes_newlines(spark):
    expected = {" a ": " a  1", "": " 1", "a\r\nb": r"a\r\nb 1"}
    assert (
        evaluate(spark, lambda value: format_report_line(value, F.lit(1)), expected)
        == expected
    )
