"""Test that sketch estimates stay within their error bounds relative to exact counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clipledger import plans
from clipledger.operators.sketches import find_heavy_hitter_coupons
from clipledger.plans import sql
from clipledger.plans.coupons import USAGE_COUNTS_SQL
from clipledger.plans.features import BASELINE_ROC_CURVE_SQL
from tests.helpers import run_sql, to_tuples


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {coupon: uses for coupon, uses, _ in heavy_hitters}
    assert all(total_uses == total for *_, total_uses in heavy_hitters)
    assert {
        coupon for coupon, uses in exact_counts.items() if uses >= 0.001 * total
    } <= estimates.keys()
    assert all(exact_counts[coupon] >= 0.0005 * total for coupon in estimates)
    assert all(
        abs(uses - exact_counts[coupon]) <= 0.0005 * total
        for coupon, uses in estimates.items()
    )


def test_heavy_hitter_coupons(spark, data_dir):
    exact_counts = dict(to_tuples(run_sql(data_dir, USAGE_COUNTS_SQL)))
    assert_heavy_hitters(
        to_tuples(plans.approx_heavy_coupons(spark, data_dir)), exact_counts
    )


def test_heavy_hitter_coupons_when_cardinality_exceeds_sketch_capacity(spark):
    coupon = F.expr(
        "CASE WHEN id % 1000 = 1 THEN 'just' WHEN id % 2500 = 2 THEN 'rare' WHEN id % 3 = 0 THEN 'hot' END"
    )
    df = spark.range(600_000, numPartitions=8).select(
        F.coalesce(coupon, F.col("id").cast("string")).alias("coupon_id"),
        F.lit("20160101").alias("date_used"),
    )
    assert_heavy_hitters(
        to_tuples(find_heavy_hitter_coupons(df)),
        Counter(df.toArrow()["coupon_id"].to_pylist()),
    )


def test_merchant_reach(spark, data_dir):
    users_by_group = defaultdict(list)
    query = f"SELECT user_id, merchant_id, strftime(received_on, '%Y-%m') FROM {sql.RECEIPTS}"
    for user, merchant, month in to_tuples(run_sql(data_dir, query)):
        if user is not None and merchant is not None:
            users_by_group[merchant, month].append(user)
            users_by_group[merchant, "all"].append(user)
    reach = to_tuples(plans.approx_merchant_reach(spark, data_dir))
    assert sorted(row[:3] for row in reach) == sorted(
        (*group, len(users)) for group, users in users_by_group.items()
    )
    for merchant, month, _, estimate in reach:
        assert estimate >= 1 and estimate == pytest.approx(
            len(set(users_by_group[merchant, month])), rel=0.05, abs=2
        )


def test_channel_overlap(spark, data_dir):
    online, offline = (
        set(run_sql(data_dir, f"SELECT user_id FROM {table}")["user_id"].to_pylist())
        - {None}
        for table in (sql.ONLINE, "offline_ledger")
    )
    ((*user_counts, overlap),) = to_tuples(
        plans.approx_channel_overlap(spark, data_dir)
    )
    assert user_counts == pytest.approx(
        [len(online), len(offline), len(online | offline)], rel=0.03, abs=2
    )
    assert overlap == pytest.approx(
        len(online & offline), abs=max(2, 0.05 * len(online | offline))
    )
    assert 0 <= overlap <= min(user_counts)


def test_delay_quantiles(spark, data_dir):
    query = f"SELECT merchant_id, list(delay_days) FROM {sql.RECEIPTS} WHERE delay_days >= 0 GROUP BY 1"
    delays = dict(to_tuples(run_sql(data_dir, query)))
    rows = to_tuples(plans.approx_delay_quantiles(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(delays.keys() - {None})
    for merchant, uses, *quantiles in rows:
        assert uses == len(delays[merchant]) and quantiles == sorted(quantiles)
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in delays[merchant]
            assert (
                sum(delay < estimate for delay in delays[merchant])
                <= (level + 0.005) * uses
            )
            assert (
                sum(delay <= estimate for delay in delays[merchant])
                >= (level - 0.005) * uses
            )


def test_baseline_auc(spark, data_dir):
    query = f"SELECT true_positives, false_positives, area_so_far FROM ({BASELINE_ROC_CURVE_SQL}) ORDER BY -place"
    last_roc_point = next(iter(to_tuples(run_sql(data_dir, query))), (0, 0, None))
    assert to_tuples(plans.approx_baseline_auc(spark, data_dir)) == [
        pytest.approx(last_roc_point, abs=0.005)
    ]
