"""Tests for text statistics and the decision lists learned from them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clipledger.llm.decision_list import Condition, DecisionList, Rule
from clipledger.llm.quality_rules import QualityRules, compute_text_statistics
from tests.helpers import to_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    evaluate_column,
    make_df,
    generate_quality_samples,
    make_labelled_df,
    edge_case_texts,
    with_conflicting_columns,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def generate_rule_samples(seed, num_samples):
    features = dict(
        zip("abcd", np.random.default_rng(seed).random((4, num_samples)), strict=True)
    )
    return features, (features["a"] > 0.8) | (features["b"] <= 0.3) & (
        features["c"] > 0.6
    )


def test_computes_text_statistics(spark):
    texts = [
        "a b c d e #\n \n \né<>\na b c d e #\né<>\r",
        "x x x x x x",
        "x x x x x",
        *edge_case_texts(),
    ]
    actual = [
        tuple(row[name] for name in BASE_COUNTS)
        for row in evaluate_column(spark, compute_text_statistics(), texts)
    ]
    assert actual[:3] == [(14, 18, 6, 1, 14), (6, 6, 0, 0, 6), (5, 5, 0, 0, 0)]
    assert actual == list(map(brute_force.base_statistics, texts))


@pytest.mark.parametrize("noise", [0, 0.05])
def test_learns_ground_truth_conjunctions_and_prunes_noise(spark, noise):
    features, labels = generate_rule_samples(0, 3000)
    model = DecisionList.learn(
        features,
        labels ^ (np.random.default_rng(1).random(3000) < noise),
        np.ones(3000),
    )
    assert (
        len(model.rules) <= 3 and sum(len(rule.conditions) for rule in model.rules) <= 9
    )
    features, labels = generate_rule_samples(2, 2000)
    test_df = spark.createDataFrame(pd.DataFrame({**features, "flagged": labels}))
    sql_first_match = F.coalesce(
        *(F.when(F.expr(str(rule)), str(rule)) for rule in model.rules)
    )
    matches = to_tuples(
        test_df.select(
            model.first_match({name: F.col(name) for name in features}),
            sql_first_match,
            "flagged",
        )
    )
    assert all(rule == sql_rule for rule, sql_rule, _ in matches)
    assert np.mean([(rule is not None) == label for rule, _, label in matches]) > 0.98


def test_first_matching_rule_applies_and_missing_values_never_match(spark):
    rules = DecisionList(
        (Rule((Condition("x", True, 2.0),)), Rule((Condition("x", True, 1.0),)))
    )
    df = spark.createDataFrame(
        [(3.0,), (2.0,), (1.0,), (None,), (float("nan"),)], "x double"
    )
    matched_rules = [
        rule for (rule,) in df.select(rules.first_match({"x": F.col("x")})).collect()
    ]
    assert matched_rules == ["x > 2.0", "x > 1.0", None, None, None]


def test_constant_feature_produces_no_rules():
    assert (
        DecisionList.learn(
            {"x": np.zeros(100)}, np.arange(100) < 30, np.ones(100)
        ).rules
        == ()
    )


def test_classifies_held_out_texts_accurately(spark):
    rules = QualityRules.fit(
        make_labelled_df(
            spark,
            [
                *generate_quality_samples(range(400)),
                *((text, 1) for text in edge_case_texts()[:6]),
            ],
        )
    )
    texts, labels = zip(*generate_quality_samples(range(400, 600)), strict=True)
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [*enumerate(texts), *((None, text) for text in edge_case_texts() * 2)],
        ),
        "kept",
        "rule",
    )
    predictions = to_tuples(rules.judge(docs_df).select("doc_id", "kept", "rule"))
    assert len(predictions) == 200 + 2 * len(edge_case_texts()) and all(
        is_kept == (rule is None) for _, is_kept, rule in predictions
    )
    assert (
        np.mean(
            [
                is_kept == labels[doc_id]
                for doc_id, is_kept, _ in predictions
                if doc_id is not None
            ]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "rows", [[], [("fine", 1), ("poor", 0), (None, 0), ("unknown", None)]]
)
def test_keeps_all_rows_when_fitted_on_too_few_low_quality_samples(spark, rows):
    rules = QualityRules.fit(make_labelled_df(spark, rows))
    assert to_tuples(
        rules.judge(make_df(spark, [(1, None), (2, "poor")])).select("kept")
    ) == [(True,), (True,)]
    assert rules.judge(make_df(spark, [])).count() == 0
