"""Gradient-boosted trees on the numeric features, for comparison with the linear model."""

from datetime import date

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from clipledger.model.features import (
    HOLDOUT_START,
    count_feature_combinations,
    received_before,
)
from clipledger.model.fitting import fit_examples, store_examples
from clipledger.model.logistic import ModelSettings
from clipledger.model.vectors import FeatureEncoder


def boosted_holdout_scores(
    features: DataFrame,
    holdout_start: date = HOLDOUT_START,
    *,
    num_trees: int = 15,
    max_depth: int = 3,
    step_size: float = 0.3
) -> DataFrame:
    """Train gradient-boosted trees on receipts before ``holdout_start`` and score those from that date on.

    Training uses weighted feature combinations, so the receipts are scanned once rather than once per tree level.
    If the training data has fewer than two classes, every row gets the same smoothed rate.
    """
    is_train = received_before(holdout_start)
    encoding = FeatureEncoder(id_columns=())
    train_df = store_examples(
        count_feature_combinations(features.filter(is_train)), encoding
    )
    holdout_df = features.filter(~is_train)
    if train_df.select("label").distinct().count() < 2:
        return fit_examples(train_df, ModelSettings(encoding)).score(holdout_df)
    estimator = GBTClassifier(
        featuresCol="vector",
        weightCol="copies",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=42,
    )
    scored = (
        estimator.fit(train_df)
        .setRawPredictionCol("")
        .setPredictionCol("")
        .transform(encoding.with_vectors(holdout_df))
    )
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "vector"
    )
