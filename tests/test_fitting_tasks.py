"""Test the per-task row limit during model fitting."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from clipledger.model import fitting
from clipledger.model.features import training_features
from clipledger.model.logistic import ModelSettings
from clipledger.model.vectors import FeatureEncoder
from tests.helpers import assert_same_rows, make_ledger_df, to_tuples


@pytest.mark.parametrize("parts", [1, 7], ids=["one large part", "small parts"])
def test_fit_limits_partition_size_without_changing_model(spark, monkeypatch, parts):
    rows = [
        (
            f"{n % 11}",
            "m",
            "c",
            "0.9",
            f"{n % 4}",
            "20160105",
            None if n % 6 else "20160106",
        )
        for n in range(700)
    ]
    features = training_features(make_ledger_df(spark, rows)).repartition(parts)
    settings = ModelSettings(FeatureEncoder(("user_id",), 64))
    baseline_model = fitting.fit(features, settings)
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, vectors):
        partition_sizes.extend(
            count
            for _, count in to_tuples(vectors.groupBy(F.spark_partition_id()).count())
        )
        return original_fit(estimator, vectors)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", 280)
    model = fitting.fit(features, settings)
    assert sum(partition_sizes) == 700 and max(partition_sizes) <= 280
    assert model.bucket_weights == pytest.approx(
        baseline_model.bucket_weights, abs=1e-6
    )
    assert model.term_weights == pytest.approx(baseline_model.term_weights, abs=1e-6)


def test_unsplittable_file_is_stored_in_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", 100)
    spark.range(700, numPartitions=1).select(
        (F.col("id") % 2).alias("value")
    ).write.parquet(f"{tmp_path}/rows")
    input_df = spark.read.parquet(f"{tmp_path}/rows")
    stored_df = fitting.store_in_small_partitions(input_df)
    assert [
        count
        for _, count in to_tuples(stored_df.groupBy(F.spark_partition_id()).count())
    ] == [100] * 7
    assert_same_rows(stored_df, input_df)
