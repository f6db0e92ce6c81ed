"""Test the distributed operators against brute-force results on multi-partition data."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipledger.operators.ordering import (
    with_running_totals,
    top_rows,
    with_row_numbers,
)
from clipledger.operators.roc import binned_auc, exact_auc, roc_curve, score_counts
from clipledger.operators.skew import count_copies, skew_aware_join, repeat_rows
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_score_counts(spark, scores, labels):
    return score_counts(
        make_df(spark, score=scores, label=labels), F.col("score"), F.col("label") == 1
    )


def max_partition_size(df):
    return max(
        count for _, count in to_tuples(df.groupBy(F.spark_partition_id()).count())
    )


def test_running_totals_span_partitions(spark):
    rng = random.Random(1)
    keys = rng.sample(range(10_000), 500)
    amounts = [rng.randint(-5, 20) for _ in range(500)]
    totals = with_running_totals(
        make_df(spark, key=keys, amount=amounts),
        [F.desc("key")],
        {"reached": F.col("amount")},
    )
    ordered = sorted(zip(keys, amounts, strict=True), reverse=True)
    running_totals = accumulate(amount for _, amount in ordered)
    expected = [
        (*row, total, sum(amounts))
        for row, total in zip(ordered, running_totals, strict=True)
    ]
    assert_same_rows(
        totals.select("key", "amount", "reached", "reached_total"), expected
    )


def test_row_numbers_are_consecutive_with_many_ties(spark):
    ratios = [0.0 if key % 3 else key / 1000 for key in range(900)]
    ranked = with_row_numbers(
        make_df(spark, key=list(range(900)), ratio=ratios),
        [F.desc("ratio"), F.asc("key")],
    )
    sorted_keys = sorted(range(900), key=lambda key: (-ratios[key], key))
    assert_same_rows(
        ranked,
        [
            (key, ratios[key], row_number)
            for row_number, key in enumerate(sorted_keys, start=1)
        ],
    )


def test_top_rows_overall_and_per_group(spark):
    df = make_df(spark, group=list("aaabb"), value=[1, 5, 3, 4, 2])
    assert to_tuples(top_rows(df, [F.desc("value")], 2)) == [("a", 5, 1), ("b", 4, 2)]
    assert_same_rows(
        top_rows(df, [F.asc("value")], 1, per="group"), [("a", 1, 1), ("b", 2, 1)]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "hot_rows", [1, 1000, 10**9], ids=["many hot keys", "one hot key", "no hot key"]
)
def test_skew_aware_join_matches_plain_join(spark, how, hot_rows):
    keys = ["hot"] * 3000 + [None] * 1000 + [f"cold {i % 2500}" for i in range(5000)]
    df = make_df(spark, key=keys, amount=[1] * len(keys)).repartition(8)
    lookup_keys = ["hot", None, "unused", *(f"cold {i}" for i in range(0, 2500, 2))]
    lookup = make_df(spark, key=lookup_keys, value=list(range(len(lookup_keys))))
    assert_same_rows(
        skew_aware_join(df, lookup, ["key"], how, hot_rows=hot_rows),
        df.join(lookup, "key", how),
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    df = spark.range(240_000, numPartitions=8).select(skewed_id.alias("id"))
    lookup = spark.range(240_000).withColumn("value", F.col("id") * 2)
    assert max_partition_size(df.join(lookup, "id")) >= 80_000
    assert max_partition_size(skew_aware_join(df, lookup, ["id"], "inner")) < 25_000


@pytest.mark.parametrize(
    ("note_length", "join"), [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, note_length, join):
    lookup = spark.range(10).withColumn("note", F.lit("x" * note_length))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined = skew_aware_join(spark.range(30), lookup, ["id"], broadcast_bytes=5_000)
        assert join in get_executed_plan(joined)
        assert_same_rows(joined, spark.range(30).join(lookup, "id", "left"))


def test_repeat_rows_drops_rows_with_zero_or_null_copies(spark):
    counts = make_df(spark, value=list("abc"), copies=[2, 0, None])
    assert_same_rows(repeat_rows(counts), [("a", 1), ("a", 2)])


def test_duplicates_are_numbered_consecutively_and_spread_across_partitions(spark):
    values = ["hot"] * 4001 + ["edge"] * 100 + [None] * 3 + ["once"]
    numbered = repeat_rows(count_copies(make_df(spark, value=values)), run_length=100)
    expected = [
        (value, i + 1)
        for value, copies in Counter(values).items()
        for i in range(copies)
    ]
    assert_same_rows(numbered, expected)
    assert max_partition_size(numbered) < 1500


def test_exact_auc_per_group(spark):
    rng = random.Random(2)
    groups = ["hot"] * 2000 + [f"small {i % 40}" for i in range(200)]
    labels = [int(rng.random() < 0.3) for _ in groups]
    scores = [round(rng.gauss(label, 1), rng.choice([0, 3])) for label in labels]
    df = make_df(spark, group=groups, score=scores, label=labels)
    expected = []
    for group in set(groups):
        indices = [i for i, name in enumerate(groups) if name == group]
        y_true = [labels[i] for i in indices]
        expected.append(
            (
                group,
                sum(y_true),
                len(y_true) - sum(y_true),
                brute_force.auc([scores[i] for i in indices], y_true),
            )
        )
    assert_same_rows(
        exact_auc(
            score_counts(df, F.col("score"), F.col("label") == 1, ["group"]), ["group"]
        ),
        expected,
    )


@pytest.mark.parametrize("area", [exact_auc, binned_auc])
def test_auc_handles_ties_signed_zero_and_single_class(spark, area):
    assert to_tuples(
        area(make_score_counts(spark, [0.1, 0.5, 0.5, 1.0], [0, 0, 1, 1]))
    ) == [(2, 2, 0.875)]
    assert to_tuples(area(make_score_counts(spark, [0.0, -0.0], [0, 1]))) == [
        (1, 1, 0.5)
    ]
    assert to_tuples(area(make_score_counts(spark, [0.1, 0.2], [1, 1]))) == [
        (2, 0, None)
    ]


@pytest.mark.parametrize("area", [exact_auc, binned_auc])
def test_auc_does_not_overflow_on_trillions_of_rows(spark, area):
    counts = make_df(
        spark,
        score=[0.2, 0.8],
        positives=[10**12, 3 * 10**12],
        negatives=[3 * 10**12, 10**12],
    )
    assert_same_rows(area(counts), [(4 * 10**12, 4 * 10**12, 0.75)])


def test_binned_auc_stays_within_tolerance_when_scores_fall_in_one_bin(spark):
    scores = [0.5 + step * 1e-9 for step in range(100)]
    assert (
        binned_auc(make_score_counts(spark, scores, [0] * 50 + [1] * 50)).first().auc
        == 1.0
    )


@pytest.mark.parametrize("bins", [101, 150, 1000])
def test_binned_auc_stays_within_tolerance_when_binning_loses_score_order(spark, bins):
    scores = [
        (bin_index + 0.5) / 10_000 + label * 1e-9
        for bin_index in range(bins)
        for label in (0, 1)
    ]
    estimate = binned_auc(make_score_counts(spark, scores, [0, 1] * bins)).first().auc
    assert estimate == pytest.approx(brute_force.auc(scores, [0, 1] * bins), abs=0.005)


def test_roc_curve(spark):
    curve = roc_curve(make_score_counts(spark, [0.1, 0.5, 0.5, 1.0], [0, 0, 1, 1]))
    expected = [
        (1, 1.0, 1, 0, 0.5, 0.0, 0.0),
        (2, 0.5, 2, 1, 1.0, 0.5, 0.375),
        (3, 0.1, 2, 2, 1.0, 1.0, 0.875),
    ]
    assert_same_rows(curve, expected)
