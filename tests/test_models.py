"""Test fitted models against the exact optimum and evaluate them on holdout receipts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clipledger import files, plans
from clipledger.model import calibration, evaluation, fitting
from clipledger.model.features import training_features
from clipledger.model.logistic import ModelSettings, RedemptionModel
from clipledger.model.segments import segment_merchants
from clipledger.model.splitting import assign_splits
from clipledger.model.vectors import FeatureEncoder
from clipledger.plans.features import SCORING_FEATURES_SQL, TRAINING_FEATURES_SQL
from clipledger.plans.merchants import CONSUMPTION_SQL
from clipledger.session import materialize
from clipledger.sources.schemas import RECEIPT_KEY
from tests import brute_force
from tests.brute_force import auc, get_labels
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_ledger_df,
    run_sql,
    stop,
    to_tuples,
)

SMALL_MODEL_SETTINGS = ModelSettings(FeatureEncoder(buckets=64))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def ledger_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def training(ledger_dir):
    return run_sql(ledger_dir, TRAINING_FEATURES_SQL).to_pylist()


@pytest.fixture(scope="module")
def optimum(training):
    return brute_force.fit(training)


@pytest.fixture(scope="module")
def optimal_predictions(ledger_dir, optimum):
    rows = run_sql(ledger_dir, SCORING_FEATURES_SQL).to_pylist()
    return list(zip(rows, optimum.probabilities(rows), strict=True))


@pytest.fixture(scope="module")
def earlier(training):
    return [row for row in training if row["date_received"] < "20160601"]


@pytest.fixture(scope="module")
def june(training):
    return [row for row in training if row["date_received"] >= "20160601"]


def reference_auc(train_rows, holdout_rows, **settings):
    return auc(
        brute_force.fit(train_rows, **settings).probabilities(holdout_rows),
        get_labels(holdout_rows),
    )


def test_reported_weights_minimize_loss_and_match_saved_model(
    spark, tmp_path, ledger_dir, training, optimum
):
    weight_rows = to_tuples(
        plans.redemption_model_weights(spark, ledger_dir, str(tmp_path))
    )
    design = brute_force.DesignMatrix(training)
    weights = np.zeros(design.width)
    support = np.zeros(design.width, int)
    for index, row_count, weight in weight_rows:
        weights[index], support[index] = weight, row_count
    assert np.array_equal(support, np.bincount(design.columns)) and len(
        weight_rows
    ) == np.count_nonzero(support)
    min_loss = design.objective(optimum.weights, get_labels(training), 0.01)
    assert (
        min_loss
        <= design.objective(weights, get_labels(training), 0.01)
        <= 1.00001 * min_loss
    )
    saved_model = RedemptionModel.load(spark, str(tmp_path))
    assert saved_model.settings == ModelSettings()
    assert np.array_equal(
        [*saved_model.bucket_weights, *saved_model.term_weights], weights
    )


def test_numeric_weights_match_optimum(spark, ledger_dir, training):
    optimal_weights = brute_force.fit(training, ids=(), width=0).weights
    expected = dict(
        zip([*brute_force.FEATURE_DEFAULTS, "intercept"], optimal_weights, strict=True)
    )
    assert dict(
        to_tuples(plans.numeric_model_weights(spark, ledger_dir))
    ) == pytest.approx(expected, rel=1e-5, abs=1e-7)


def test_constant_features_have_zero_weight(spark):
    row_counts = {
        ("0", None): 3,
        ("0", "20160106"): 7,
        ("1", None): 11,
        ("1", "20160106"): 6,
    }
    rows = [
        ("1", "1", "c", "0.95", distance, "20160105", used)
        for distance, used in Counter(row_counts).elements()
    ]
    features = training_features(make_ledger_df(spark, rows))
    optimal_weights = brute_force.fit(
        features.toArrow().to_pylist(), ids=(), width=0
    ).weights
    assert np.count_nonzero(optimal_weights) == 2
    assert fitting.fit_without_ids(features).term_weights == pytest.approx(
        optimal_weights, rel=1e-5
    )


def test_fit_excludes_overflowing_feature(spark):
    # Synthetic distances near the floating-point limits.
    outcomes = [
        ("1.7e308", "20160105", None),
        ("-1.7e308", "20160105", None),
        ("1", "20160106", "20160107"),
    ]
    features = training_features(
        make_ledger_df(
            spark, [("1", "1", "c", "0.9", *outcome) for outcome in outcomes * 3]
        )
    )
    for model in (
        fitting.fit_without_ids(features),
        fitting.fit(features, SMALL_MODEL_SETTINGS),
    ):
        assert np.isfinite(model.term_weights).all()
        assert all(
            (row.probability > 0.5) == row.label
            for row in model.score(features).collect()
        )


def test_scoring_applies_weights_to_full_feature_vector(spark, odd_dir):
    weights = np.random.default_rng(3).normal(0, 0.05, 16 + 8)
    model = RedemptionModel(
        ModelSettings(FeatureEncoder(buckets=16)), weights[:16], weights[16:], 2, 1
    )
    features = plans.training_features(spark, odd_dir)
    examples = fitting.store_examples(features, model.settings.encoding, *RECEIPT_KEY)
    for scored_df in (model.score(features), model.score_encoded(examples)):
        rows = scored_df.toArrow().to_pylist()
        assert len(rows) == features.count()
        expected = brute_force.DesignMatrix(rows, width=16).probabilities(weights)
        assert [row["probability"] for row in rows] == pytest.approx(expected)


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        RedemptionModel.load(spark, model_dir)
    RedemptionModel.constant(SMALL_MODEL_SETTINGS, rows=1).save(spark, model_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "publish_text", stop)
        RedemptionModel.constant(SMALL_MODEL_SETTINGS, rows=2).save(spark, model_dir)
    assert RedemptionModel.load(spark, model_dir).rows == 1
    RedemptionModel.constant(SMALL_MODEL_SETTINGS, rows=3).save(spark, model_dir)
    assert RedemptionModel.load(spark, model_dir).rows == 3


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(ValueError, match="at most 8388608 buckets"):
        ModelSettings(FeatureEncoder(buckets=2**24))


def test_id_effects(spark, ledger_dir, optimum):
    effects = to_tuples(plans.model_id_effects(spark, ledger_dir))
    assert_same_rows(
        [row[:-1] for row in effects],
        plans.hashed_id_buckets(spark, ledger_dir).drop("bucket"),
    )
    optimal_weights = [
        optimum.weights[brute_force.hash_bucket(column, value)]
        for column, value, *_ in effects
    ]
    assert [math.log(row[-1]) for row in effects] == pytest.approx(
        optimal_weights, abs=0.01
    )


def test_holdout_auc_per_coupon(spark, ledger_dir, earlier, june):
    scores_by_coupon = defaultdict(list)
    for row, prob in zip(
        june, brute_force.fit(earlier).probabilities(june), strict=True
    ):
        scores_by_coupon[row["coupon_id"]].append((prob, row["label"]))
    expected = {
        coupon: auc(*zip(*pairs, strict=True))
        for coupon, pairs in scores_by_coupon.items()
    }
    rows = to_tuples(plans.coupon_holdout_auc(spark, ledger_dir))
    assert sorted(row[0] for row in rows) == sorted(
        coupon for coupon, roc_auc in expected.items() if roc_auc is not None
    )
    assert all(
        positives + negatives == len(scores_by_coupon[coupon])
        for coupon, positives, negatives, _ in rows
    )
    assert (
        np.mean([abs(roc_auc - expected[coupon]) for coupon, *_, roc_auc in rows])
        < 0.001
    )


@pytest.mark.parametrize(
    ("centre", "spread"),
    [(-2, 2), (-2, 0.1), (-20, 2)],
    ids=["usual", "narrow", "tiny"],
)
def test_model_auc_is_exact(spark, centre, spread):
    rng = np.random.default_rng(5)
    latent_scores = rng.normal(size=200_000)
    labels = np.append(
        latent_scores + rng.normal(size=len(latent_scores)) > 1, [0.0, 1.0]
    )
    probs = np.append(1 / (1 + np.exp(-centre - spread * latent_scores)), [0.0, 1.0])
    scored_df = materialize(
        spark.createDataFrame(pa.table({"probability": probs, "label": labels}))
    )
    expected = (labels.sum(), len(labels) - labels.sum(), auc(probs, labels))
    assert to_tuples(evaluation.model_auc(scored_df)) == [
        pytest.approx(expected, abs=1e-12)
    ]


def test_model_auc_distinguishes_nearly_equal_scores(spark):
    scored = pa.table(
        {"probability": 0.5 + 1e-12 * np.arange(20), "label": [0.0] * 10 + [1.0] * 10}
    )
    assert to_tuples(evaluation.model_auc(spark.createDataFrame(scored))) == [
        (10, 10, 1.0)
    ]


def test_reports_train_and_validation_auc(spark, ledger_dir, training):
    rows = (
        assign_splits(plans.training_features(spark, ledger_dir)).toArrow().to_pylist()
    )
    train, holdout = (
        [row for row in rows if row["side"] == split]
        for split in ("train", "validation")
    )
    counts = (len(training), get_labels(training).sum(), len(holdout))
    expected = (*counts, reference_auc(train, train), reference_auc(train, holdout))
    assert to_tuples(plans.redemption_validation_auc(spark, ledger_dir)) == [
        pytest.approx(expected, abs=0.001)
    ]


def test_penalty_search(spark, ledger_dir, earlier, june):
    rows = to_tuples(plans.penalty_search(spark, ledger_dir))
    expected = {
        penalty: reference_auc(earlier, june, penalty=float(penalty))
        for penalty in ("0.001", "0.01", "0.1", "1")
    }
    assert {row[0]: row[3] for row in rows} == pytest.approx(expected, abs=0.002)
    assert {row[1:3] for row in rows} == {(len(earlier), len(june))}
    assert [row[0] for row in rows if row[4]] == [max(rows, key=lambda row: row[3])[0]]


def test_id_feature_ablation(spark, ledger_dir, earlier, june):
    ids = tuple(brute_force.ID_PREFIXES)
    variants = {"all": ids, "no_ids": ()} | {
        f"no_{excluded[:-3]}": tuple(set(ids) - {excluded}) for excluded in ids
    }
    rows = to_tuples(plans.id_feature_ablation(spark, ledger_dir))
    expected = {
        name: reference_auc(earlier, june, ids=included)
        for name, included in variants.items()
    }
    assert {row[0]: row[3] for row in rows} == pytest.approx(expected, abs=0.001)
    assert {row[1:3] for row in rows} == {(len(earlier), len(june))}


def test_backtest_trains_only_on_mature_labels(spark, ledger_dir, training):
    train_cutoffs = {
        "2016-03": "20160214",
        "2016-04": "20160316",
        "2016-05": "20160415",
        "2016-06": "20160516",
    }
    metrics_by_month = {
        month: metrics
        for month, *metrics in to_tuples(plans.monthly_backtest(spark, ledger_dir))
    }
    assert metrics_by_month.keys() == train_cutoffs.keys()
    for month, cutoff in train_cutoffs.items():
        train = [row for row in training if row["date_received"] <= cutoff]
        holdout = [
            row
            for row in training
            if row["date_received"][:6] == month.replace("-", "")
        ]
        probs = brute_force.fit(train).probabilities(holdout)
        labels = get_labels(holdout)
        expected = [
            len(train),
            len(holdout),
            labels.sum(),
            auc(probs, labels),
            probs.mean(),
        ]
        assert metrics_by_month[month] == pytest.approx(expected, abs=0.001)


def test_gain_deciles(spark, ledger_dir, earlier, june):
    probs = brute_force.fit(earlier).probabilities(june)
    sorted_indices = np.argsort(-probs)
    deciles = 10 * np.arange(len(june)) // len(june) + 1
    rows = sorted(to_tuples(plans.model_gain_deciles(spark, ledger_dir)))
    assert [row[0] for row in rows] == list(range(1, 11))
    for decile, receipt_count, redeemed_count, mean_prob, cumulative_gain in rows:
        decile_indices = sorted_indices[deciles == decile]
        assert receipt_count == len(decile_indices)
        assert redeemed_count == pytest.approx(
            get_labels(june)[decile_indices].sum(), abs=3
        )
        assert mean_prob == pytest.approx(probs[decile_indices].mean(), abs=0.001)
        assert cumulative_gain == pytest.approx(
            sum(row[2] for row in rows[:decile]) / get_labels(june).sum()
        )


def test_gain_deciles_handle_few_rows_and_tied_scores(spark, many_partitions):
    small_df = spark.createDataFrame(
        pa.table({"probability": [0.9, 0.5, 0.1], "label": [0.0] * 3})
    )
    assert_same_rows(
        calibration.gain_deciles(small_df),
        [(1, 1, 0, 0.9, None), (4, 1, 0, 0.5, None), (7, 1, 0, 0.1, None)],
    )
    tied_df = spark.createDataFrame(
        pa.table({"probability": [0.1] * 100, "label": [1.0] * 20 + [0.0] * 80})
    )
    assert_same_rows(
        calibration.gain_deciles(tied_df),
        [(decile, 10, 2, 0.1, decile / 10) for decile in range(1, 11)],
    )


def test_expected_redemptions(spark, ledger_dir, optimal_predictions):
    probs_by_merchant = defaultdict(list)
    for row, prob in optimal_predictions:
        probs_by_merchant[row["merchant_id"]].append(prob)
    rows = to_tuples(plans.merchant_expected_redemptions(spark, ledger_dir))
    assert sorted(row[0] for row in rows) == sorted(probs_by_merchant.keys() - {None})
    for merchant, receipt_count, redemptions, rate in rows:
        assert receipt_count == len(
            probs_by_merchant[merchant]
        ) and redemptions == pytest.approx(rate * receipt_count)
        assert rate == pytest.approx(np.mean(probs_by_merchant[merchant]), abs=0.005)


def test_top_users(spark, ledger_dir, optimal_predictions):
    max_probs = defaultdict(dict)
    rankings = defaultdict(list)
    for row, prob in sorted(optimal_predictions, key=lambda pair: pair[1]):
        if row["user_id"] is not None:
            max_probs[row["coupon_id"]][row["user_id"]] = prob
    for coupon, rank, user, prob, recipient_count in sorted(
        to_tuples(plans.coupon_top_users(spark, ledger_dir))
    ):
        rankings[coupon].append((-prob, user))
        assert (rank, recipient_count) == (
            len(rankings[coupon]),
            len(max_probs[coupon]),
        )
        assert (
            prob == round(prob, 6) == pytest.approx(max_probs[coupon][user], abs=0.005)
        )
    for coupon, user_probs in max_probs.items():
        assert rankings[coupon] == sorted(set(rankings[coupon]))
        top_probs = sorted(user_probs.values(), reverse=True)[:10]
        assert [-negated_prob for negated_prob, _ in rankings[coupon]] == pytest.approx(
            top_probs, abs=0.005
        )


def test_tree_model_auc_is_competitive_with_linear_model(
    spark, ledger_dir, earlier, june
):
    rows = to_tuples(plans.tree_model_holdout_scores(spark, ledger_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        ([row[name] for name in (*RECEIPT_KEY, "label")] for row in june),
    )
    *_, labels, probs = zip(*rows, strict=True)
    assert 0 <= min(probs) <= max(probs) <= 1
    assert auc(probs, labels) > reference_auc(earlier, june, ids=()) - 0.01


@pytest.mark.parametrize(
    ("dates_used", "rate"), [([], 0.5), ([None] * 3, 0.2), (["20160102"] * 3, 0.8)]
)
def test_fit_falls_back_to_smoothed_constant_without_both_classes(
    spark, tmp_path, dates_used, rate
):
    receipt = ("1", "1", "c", "0.9", "1", "20160101")
    features = training_features(
        make_ledger_df(spark, [(*receipt, used) for used in dates_used])
    )
    fitting.fit(features, SMALL_MODEL_SETTINGS).save(spark, str(tmp_path))
    model = RedemptionModel.load(spark, str(tmp_path))
    assert not model.saw_both_labels
    assert (
        model.predict(make_ledger_df(spark, [(*receipt, None)])).first().probability
        == rate
    )


def test_extreme_values_produce_valid_probabilities(spark, odd_dir):
    # Synthetic values near the floating-point limits.
    offers = ["1.7e308:1.7e308", "1e-300:1e300", "1.7e308:-1.7e308", "-1.7e308"]
    receipts = make_ledger_df(
        spark, [(None, None, "", offer, "1.7e308", "", None) for offer in offers]
    )
    model = fitting.fit(plans.training_features(spark, odd_dir), SMALL_MODEL_SETTINGS)
    assert [0 <= row[-1] <= 1 for row in to_tuples(model.predict(receipts))] == [
        True
    ] * len(offers)


def test_reports_return_placeholder_rows_for_empty_ledger(spark, empty_dir):
    features = plans.training_features(spark, empty_dir)
    validation = evaluation.validate(
        evaluation.split_examples(features, SMALL_MODEL_SETTINGS), SMALL_MODEL_SETTINGS
    )
    assert to_tuples(validation) == [(0, 0, 0, None, None)]
    penalties = evaluation.compare_penalties(
        features, ["0.1", "1"], SMALL_MODEL_SETTINGS
    )
    assert_same_rows(penalties, [("0.1", 0, 0, None, False), ("1", 0, 0, None, True)])
    assert [
        weight for _, weight in to_tuples(plans.numeric_model_weights(spark, empty_dir))
    ] == [None] * 8
    assert plans.tree_model_holdout_scores(spark, empty_dir).isEmpty()


def test_backtest_metrics_are_null_without_usable_training_data(spark):
    dates = [
        ("20160214", None),
        ("20160215", "20160216"),
        ("20160301", None),
        ("20160331", "20160401"),
    ]
    features = training_features(
        make_ledger_df(spark, [("1", "1", "c", None, None, *pair) for pair in dates])
    )
    expected = [("2016-03", 1, 2, 1, None, None), ("2016-04", 3, 0, 0, None, None)]
    assert_same_rows(
        evaluation.backtest(features, ["2016-03", "2016-04"], SMALL_MODEL_SETTINGS),
        expected,
    )


def test_merchants_are_assigned_to_nearest_centroid(spark, data_dir):
    rows = to_tuples(plans.merchant_segments(spark, data_dir))
    consumption = to_tuples(run_sql(data_dir, CONSUMPTION_SQL))
    shares = [
        (merchant, *(count / sum(counts) for count in counts))
        for merchant, *counts in consumption
        if sum(counts)
    ]
    assert_same_rows([row[:-1] for row in rows], shares)
    centroids = {
        segment: np.mean([row[1:4] for row in rows if row[4] == segment], axis=0)
        for *_, segment in rows
    }
    assert sorted(centroids) == list(range(4 if rows else 0))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    for _, *point, segment in rows:
        assert (
            math.dist(point, centroids[segment])
            <= min(math.dist(point, mean) for mean in centroids.values()) + 0.001
        )


def test_few_distinct_consumption_profiles_each_get_a_segment(spark):
    counts = {
        "merchant_id": [1, 2, 3, 4],
        "negative": [1, 2, 0, 0],
        "normal": [2, 4, 0, 0],
        "positive": [0, 0, 5, 0],
    }
    segments_df = segment_merchants(spark.createDataFrame(pa.table(counts)))
    assert_same_rows(
        segments_df.select("merchant_id", "segment"), [(1, 1), (2, 1), (3, 0)]
    )
