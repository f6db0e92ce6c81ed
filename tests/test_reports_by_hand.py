"""Test reports against hand-calculated results on a small synthetic dataset.

The rows cover boundary cases: purchases on days 10, 11, 20 and 21 of a month, delays of -1, 0, 15 and 16 days, and ties.
"""

from datetime import date, datetime
from math import sqrt

import pytest

from clipledger import plans
from clipledger.sources.schemas import ONLINE_HEADER
from tests import odd_tables
from tests.helpers import assert_same_rows

# 5 May 2016 was a Thursday, and 11 May a Wednesday.
LEDGER = [
    ("u", "m", "c", "20:5", "1", "20160511", "20160510"),
    ("u", "m", "c", "20:5", "1", "20160511", "20160511"),
    ("v", "m", "d", "0.9", "4.0", "20160505", "20160520"),
    ("w", "m", "d", "0.9", "4", "20160505", "20160521"),
    ("x", "n", "d", "0.9", "4", "20160505", None),
    ("x", "n", "d", "0.9", "4", "20160505", None),
    ("u", "m", None, None, None, None, "20160526"),
    ("u", "m", None, None, "far", None, "20160611"),
    (" ", None, "e", "1:2:3", None, "20160230", "soon"),
]
UNLABELLED = [
    ("u", "m", "c", "20:5", "1", "20160526"),
    ("u", "m", "c", "20:5", "1", "20160527"),
    ("new", "m", "d", "0.9", None, "20160707"),
    (None, "n", "new", "30:", "far", "soon"),
    ("u", "m", None, None, "1", None),
]
UPDATES = [
    (1, datetime(2016, 6, 1), "x", "n", "d", "0.9", "4", "20160505", "20160521"),
    (2, datetime(2016, 6, 1), "x", "n", "d", "0.9", "4", "20160505", "20160520"),
    (3, datetime(2016, 6, 2), "v", "m", "d", "0.9", "4", "20160505", "20160504"),
    (4, datetime(2016, 6, 1), "v", "m", "d", "0.9", "4", "20160505", "20160505"),
    (5, datetime(2016, 6, 9), "y", "m", "d", "0.9", "4", "20160601", None),
    (6, datetime(2016, 6, 9), None, "m", "d", "0.9", "4", "20160401", None),
]
ONLINE = {
    "a": [
        ONLINE_HEADER,
        "u,10,1,9,x,20160430,20160501",
        "u,0010,1,10,x,20160501,20160502,extra",
        "z,9,1,9,x,20160501,20160503",
        "z,9,1,9,x,20160501,20160503",
        "z,8,1,9,x,20160501,20160503",
        "v,7,1,null,null,null,20160601",
        "w,7,2,9,x,20160630,null",
        "x,7,0,null,null,null,null",
    ],
    "b": ["", "z,7.0,2,9,x,20160501,null", ONLINE_HEADER],
}


def may_date(day):
    return date(2016, 5, day)


def cube_rows(discount_type, distance_band, weekday, receipt_count, redeemed_count):
    group_keys = [
        (a, b, c)
        for a in (discount_type, "all")
        for b in (distance_band, "all")
        for c in (weekday, "all")
    ]
    return [
        (*key, receipt_count, redeemed_count, redeemed_count / receipt_count)
        for key in group_keys[:-1]
    ]


EXPECTED = {
    "online_file_audit": [("a", 9, 1, 0, 0, 8, 1), ("b", 3, 1, 1, 1, 0, 0)],
    "offline_value_audit": [
        ("offline_ledger", "user_id", 9, 0, 1),
        ("offline_ledger", "merchant_id", 9, 1, 0),
        ("offline_ledger", "coupon_id", 9, 2, 0),
        ("offline_ledger", "discount_rate", 9, 2, 1),
        ("offline_ledger", "distance", 9, 2, 1),
        ("offline_ledger", "date_received", 9, 2, 1),
        ("offline_ledger", "date_used", 9, 2, 1),
        ("offline_unlabelled", "user_id", 5, 1, 0),
        ("offline_unlabelled", "merchant_id", 5, 0, 0),
        ("offline_unlabelled", "coupon_id", 5, 1, 0),
        ("offline_unlabelled", "discount_rate", 5, 1, 1),
        ("offline_unlabelled", "distance", 5, 1, 1),
        ("offline_unlabelled", "date_received", 5, 1, 1),
    ],
    "repeated_receipts": [
        ("u", "m", "c", "20160511", 2, 2, 1),
        ("x", "n", "d", "20160505", 2, 1, 0),
    ],
    "late_report_label_changes": [("2016-05", 3, 2, 1, 0), ("2016-06", 0, 0, 0, 1)],
    "merchant_time_distribution": [
        ("m", True, 4, 0.25, 0.5, 0.25),
        ("m", False, 2, 0.0, 0.5, 0.5),
    ],
    "merchant_monthly_consumption": [
        ("merchant_month", "m", "2016-05", 0, 1, 4, 0.8),
        ("merchant_month", "m", "2016-06", 0, 1, 0, 0.0),
        ("merchant_month", "n", "2016-05", 2, 0, 0, 0.0),
        ("merchant", "m", None, 0, 2, 4, 4 / 6),
        ("merchant", "n", None, 2, 0, 0, 0.0),
        ("month", None, "2016-05", 2, 1, 4, 4 / 7),
        ("month", None, "2016-06", 0, 1, 0, 0.0),
        ("all", None, None, 2, 2, 4, 0.5),
    ],
    "merchant_daily_trend": [
        ("m", may_date(10), 1, 1, 1, 1, 1.0),
        ("m", may_date(11), 1, 1, 2, 2, 1.0),
        ("m", may_date(20), 1, 1, 1, 1, 1.0),
        ("m", may_date(21), 1, 1, 2, 2, 1.0),
        ("m", may_date(26), 1, 0, 3, 2, 2 / 3),
        ("m", date(2016, 6, 11), 1, 0, 1, 0, 0.0),
    ],
    "merchant_discount_cost": [("m", "2016-05", 2, 10.0, 40.0, 2, 0.9, 0)],
    "monthly_top_merchants": [
        ("2016-05", 1, 9, 1.0, 2, 2),
        ("2016-05", 2, 10, 1.0, 2, 2),
        ("2016-05", 3, 8, 1.0, 1, 1),
        ("2016-06", 1, 7, 0.0, 0, 2),
    ],
    "top_coupons_per_merchant": [
        (10, 1, "10", 1, 0.5),
        (10, 2, "9", 1, 0.5),
        (9, 1, "9", 2, 1.0),
        (8, 1, "9", 1, 1.0),
    ],
    "user_channel_consumption": [
        ("u", 0, 0, 2, 0, 2, 2),
        ("v", 0, 1, 0, 0, 0, 1),
        ("w", 1, 0, 0, 0, 0, 1),
        ("x", 0, 0, 0, 2, 0, 0),
        ("z", 1, 0, 3, 0, 0, 0),
        (" ", 0, 0, 0, 0, 0, 1),
    ],
    "redemption_by_online_habit": [
        ("coupon_buyer", 1, 2, 1, 0.5),
        ("buyer", 1, 1, 1, 1.0),
        ("collector", 1, 1, 0, 0.0),
        ("none", 1, 2, 0, 0.0),
    ],
    "redemption_by_prior_purchases": [(0, 4, 1, 0.25), (1, 2, 1, 0.5)],
    "repeat_purchase_rates": [("m", True, 4, 2, 0.5), ("m", False, 2, 0, 0.0)],
    "coupon_redemption_outcomes": [
        ("c", 2, 1, 1, 0, 1, 0, 0.5, 0.0),
        ("d", 4, 3, 1, 1, 0, 2, 0.25, 15.0),
    ],
    "redemption_rate_cube": [
        *cube_rows("threshold", "1", "4", 2, 1),
        *cube_rows("other", "4", "5", 4, 1),
        ("all", "all", "all", 6, 2, 1 / 3),
    ],
    "redemption_delay_distribution": [
        (-1, 1, 0.25, 0.25, False),
        (0, 1, 0.25, 0.5, True),
        (15, 1, 0.25, 0.75, True),
        (16, 1, 0.25, 1.0, False),
    ],
    "receipt_cohort_curves": [
        *((may_date(2), days, 4, 0, 0.0) for days in range(15)),
        (may_date(2), 15, 4, 1, 0.25),
        *((may_date(9), days, 2, 1, 0.5) for days in range(16)),
    ],
    "open_coupons_by_day": [
        ("m", may_date(5), 2, 2, 0),
        *(("m", may_date(day), 2, 0, 0) for day in range(6, 11)),
        ("m", may_date(11), 4, 2, 1),
        *(("m", may_date(day), 3, 0, 0) for day in range(12, 20)),
        ("m", may_date(20), 3, 0, 1),
        *(("m", may_date(day), 1, 0, 0) for day in range(21, 27)),
        ("n", may_date(5), 2, 2, 0),
        *(("n", may_date(day), 2, 0, 0) for day in range(6, 21)),
    ],
    "feature_summary": [
        ("training", "discount_rate_f", 6, 0, 0.85, sqrt(0.006), 0.75, 0.9),
        ("training", "is_manjian", 6, 0, 1 / 3, sqrt(4 / 15), 0.0, 1.0),
        ("training", "manjian_threshold", 6, 0, 20 / 3, 20 * sqrt(4 / 15), 0.0, 20.0),
        ("training", "manjian_reduction", 6, 0, 5 / 3, 5 * sqrt(4 / 15), 0.0, 5.0),
        ("training", "distance_f", 6, 0, 3.0, sqrt(2.4), 1.0, 4.0),
        ("training", "recv_day", 6, 0, 7.0, sqrt(9.6), 5.0, 11.0),
        ("training", "recv_dow", 6, 0, 14 / 3, sqrt(4 / 15), 4.0, 5.0),
        ("scoring", "discount_rate_f", 4, 0, 0.85, sqrt(0.015), 0.75, 1.0),
        ("scoring", "is_manjian", 4, 0, 0.75, 0.5, 0.0, 1.0),
        ("scoring", "manjian_threshold", 4, 0, 17.5, sqrt(475 / 3), 0.0, 30.0),
        ("scoring", "manjian_reduction", 3, 1, 10 / 3, sqrt(25 / 3), 0.0, 5.0),
        ("scoring", "distance_f", 3, 1, 1 / 3, sqrt(4 / 3), -1.0, 1.0),
        ("scoring", "recv_day", 3, 1, 20.0, sqrt(127), 7.0, 27.0),
        ("scoring", "recv_dow", 3, 1, 16 / 3, sqrt(1 / 3), 5.0, 6.0),
    ],
    "feature_drift": [
        ("discount_rate_f", 5 / 12, 0.25),
        ("is_manjian", 5 / 12, 0.0),
        ("manjian_threshold", 5 / 12, 0.25),
        ("manjian_reduction", 5 / 12, 0.25),
        ("distance_f", 2 / 3, 0.5),
        ("recv_day", 1.0, 1.0),
        ("recv_dow", 0.5, 0.5),
    ],
    "scoring_id_coverage": [
        (True, True, True, 2, 0.5),
        (False, True, True, 1, 0.25),
        (False, True, False, 1, 0.25),
    ],
    "receipt_history_features": [
        *(
            ("training", *row[:3], row[5], float(index in (1, 2)), *[0] * 8)
            for index, row in enumerate(LEDGER[:6])
        ),
        ("scoring", "u", "m", "c", "20160526", None, 0, 0, 2, 1, 0, 0, 0, 0),
        ("scoring", "u", "m", "c", "20160527", None, 2, 1, 4, 2, 2, 1, 2, 1),
        ("scoring", "new", "m", "d", "20160707", None, 0, 0, 4, 2, 4, 1, 0, 0),
        ("scoring", None, "n", "new", "soon", *[None] * 9),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    lines = [
        (name, number, line)
        for name, content in ONLINE.items()
        for number, line in enumerate(content, start=1)
    ]
    rows_by_table = {
        "offline_ledger": LEDGER,
        "offline_unlabelled": UNLABELLED,
        "offline_updates": UPDATES,
    }
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("small"), online_lines=lines, **rows_by_table
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, small_dir, name):
    assert_same_rows(getattr(plans, name)(spark, small_dir), EXPECTED[name])
