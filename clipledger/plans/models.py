"""Queries that fit the redemption model and return its weights, evaluation metrics and predictions."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.model import calibration, evaluation, fitting, targeting, weights
from clipledger.model.features import training_features
from clipledger.model.logistic import RedemptionModel
from clipledger.model.trees import boosted_holdout_scores
from clipledger.model.vectors import FeatureEncoder
from clipledger.session import new_scratch_path, spread
from clipledger.sources import tables
from clipledger.sources.schemas import RECEIPT_KEY


def redemption_model_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model on all training receipts, save it, and return its weights."""
    examples = fitting.store_examples(
        _load_training_features(spark, data_dir), FeatureEncoder()
    )
    model = fitting.fit_examples(examples)
    model.save(spark, output_dir or new_scratch_path(spark, "model"))
    return weights.get_active_weights(model, examples)


def model_id_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map model weights back to ids to show how each user, merchant and coupon affects the odds of redemption."""
    training_df = _load_training_features(spark, data_dir)
    return weights.id_effects(fitting.fit(training_df), training_df)


def numeric_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model without id features to convergence and return its discount, distance and calendar coefficients."""
    return weights.build_coefficient_table(
        spark, fitting.fit_without_ids(_load_training_features(spark, data_dir))
    )


def redemption_validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's AUC on a random 20% validation split held out from training."""
    return evaluation.validate(
        evaluation.split_examples(_load_training_features(spark, data_dir))
    )


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare several regularization strengths on the June holdout set."""
    return evaluation.compare_penalties(_load_training_features(spark, data_dir))


def id_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the costly user, merchant and coupon id features improve the model on the June holdout set."""
    return evaluation.compare_id_features(_load_training_features(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model trained on outcomes known before that month."""
    return evaluation.backtest(_load_training_features(spark, data_dir))


def model_gain_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual redemption by score decile on the June holdout set."""
    return calibration.gain_deciles(
        evaluation.holdout_scores(_load_training_features(spark, data_dir))
    )


def coupon_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-coupon AUC on the June holdout set. Targeting reminders depends on ranking users within a coupon."""
    return evaluation.auc_per_coupon(
        evaluation.holdout_scores(_load_training_features(spark, data_dir))
    )


def tree_model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the June holdout set with boosted trees on the numeric features, for comparison with the linear model."""
    return boosted_holdout_scores(_load_training_features(spark, data_dir)).select(
        *RECEIPT_KEY, "label", "probability"
    )


def merchant_expected_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected number of redemptions among each merchant's unlabelled receipts."""
    return targeting.expected_redemptions(_fit_and_predict(spark, data_dir))


def coupon_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon's top ten recipients by predicted redemption probability."""
    return targeting.top_users_per_coupon(_fit_and_predict(spark, data_dir))


def fit_model(spark: SparkSession, data_dir: str) -> RedemptionModel:
    """Fit the redemption model on all training receipts in ``data_dir``."""
    return fitting.fit(_load_training_features(spark, data_dir))


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_features(spread(tables.offline_ledger(spark, data_dir)))


def _fit_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_model(spark, data_dir).predict(
        tables.offline_unlabelled(spark, data_dir)
    )
