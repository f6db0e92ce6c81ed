"""Tests for per-document hashing and the helpers shared by all operators."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipledger.llm import sampling, text
from clipledger.llm.logistic import SparseRows, fit_logistic, sigmoid
from clipledger.llm.rows import salted_join
from clipledger.llm.scratch import SHUFFLE_CLEANUP_SETTING, materialize
from clipledger.session import CHECKPOINT_SETTING
from tests.helpers import assert_same_rows, session_settings
from tests.llm.corpus import LABELS_ARROW_SCHEMA, make_df, make_labelled_df, split_words


@settings(deadline=None)
@given(st.text(st.sampled_from("ab \t\n\x0b\x0c\r\x1c\x85\xa0 é🙂")))
def test_bytes_split_matches_word_separators(sample):
    assert [word.decode() for word in sample.encode().split()] == split_words(sample)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 15))
def test_rolling_hashes_match_polynomial_hash_of_each_window(symbols, width):
    starts = range(len(symbols) - width + 1)
    expected = [
        sum(symbols[start + i] * text.BASE**i for i in range(width)) % 2**64
        for start in starts
    ]
    assert text.window_hashes(np.array(symbols, np.uint64), width).tolist() == expected


def test_ngrams_are_preserved_across_chunk_boundaries(monkeypatch):
    sample = "abcabc é🙂 abcab"
    orders = range(2, 5)
    hash_counts = Counter(np.concatenate(list(text.ngram_hashes(sample, orders))))
    ngram_counts = Counter(
        sample[start : start + n]
        for n in orders
        for start in range(len(sample) - n + 1)
    )
    assert sorted(hash_counts.values()) == sorted(ngram_counts.values())
    for chunk_size in (1, 2, 7):
        monkeypatch.setattr(text, "STRETCH", chunk_size)
        assert (
            Counter(np.concatenate(list(text.ngram_hashes(sample, orders))))
            == hash_counts
        )


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    weights = rng.uniform(0.5, 2, 300)
    targets = rng.random(300) < sigmoid(features[:, :3] @ (2, -1, 3))
    coefficients = fit_logistic(
        SparseRows.of(features), targets, weights, l1=8.0, l2=1.0
    )
    gradient = (
        features.T @ (weights * (sigmoid(features @ coefficients) - targets))
        + coefficients
    )
    assert gradient[coefficients != 0] == pytest.approx(
        -8 * np.sign(coefficients[coefficients != 0]), abs=1e-4
    )
    assert (coefficients == 0).any() and (abs(gradient[coefficients == 0]) <= 8).all()


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "left", spread_by="id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        len(
            {
                partition_id
                for key, partition_id in joined_df.select(
                    "key", F.spark_partition_id()
                ).collect()
                if key == 0
            }
        )
        > 3
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "false"}):
        files = materialize(spark.range(3), "numbers").inputFiles()
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_sampling_respects_limits_and_preserves_weighted_label_distribution(spark):
    rows = [(f"text {i:05}", int(i % 20 == 0)) for i in range(4000)]
    rows += [("copy", 0)] * 500 + [
        (None, 1),
        ("", 1),
        ("no label", None),
        ("x" * 9000, 1),
    ]
    samples = [
        sampling.draw_sample(
            make_labelled_df(spark, rows, partitions=num_partitions), 1000, 6000
        ).gather()
        for num_partitions in (1, 5)
    ]
    texts, labels, weights = samples[0]
    assert texts == samples[1][0] and len(set(texts)) == len(texts)
    assert labels.sum() == 200 and 2980 < sum(map(len, texts)) - 200 * 10 <= 3000
    assert np.average(labels, weights=weights) == pytest.approx(0.05, abs=0.01)


def test_duplicate_empty_and_oversized_texts_do_not_reduce_sample_size(spark):
    rows = [(f"rare {i}", 0) for i in range(3)] + [
        (f"common {i}", 1) for i in range(500)
    ]
    duplicate_rows = [rows[0], rows[-1], ("", 0)] * 5000
    oversized_rows = [(f"{i} {'x' * 300}", 1) for i in range(5000)]
    baseline_sample, noisy_sample = (
        sampling.draw_sample(make_labelled_df(spark, rows + extra_rows), 40, 2000)
        for extra_rows in ([], duplicate_rows + oversized_rows)
    )
    texts, labels, _ = noisy_sample.gather()
    assert Counter(labels.tolist()) == {0: 3, 1: 20}
    assert (
        texts == baseline_sample.gather()[0]
        and noisy_sample.weights == baseline_sample.weights
    )


def test_sampling_rejects_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_CLASSES", 2)
    with pytest.raises(ValueError, match="different labels"):
        sampling.draw_sample(
            make_labelled_df(spark, [("a", 1), ("b", 2), ("c", 3)]), 10, 100
        )


def test_excludes_null_and_conflicting_labels(spark):
    docs_df = make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")])
    labels_df = make_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1)],
        LABELS_ARROW_SCHEMA,
    )
    assert_same_rows(
        sampling.get_labelled_texts(docs_df, labels_df, "quality"), [("a", 1), ("d", 0)]
    )
    assert (
        sampling.get_labelled_texts(docs_df, labels_df, "quality", max_labels=1).count()
        <= 1
    )
