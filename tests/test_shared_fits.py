"""Tests for sharing hashed features and cache capacity across model fits on the same receipts."""

import pytest
from pyspark.ml.feature import FeatureHasher

from clipledger import plans
from clipledger.model import evaluation, fitting
from clipledger.model.logistic import ModelSettings
from clipledger.model.vectors import FeatureEncoder


@pytest.mark.parametrize(
    "ids", evaluation.ID_VARIANTS.values(), ids=evaluation.ID_VARIANTS
)
def test_vectors_from_buckets_match_directly_hashed_vectors(spark, odd_dir, ids):
    encoder = FeatureEncoder(ids, buckets=16)
    df = encoder.vectors_from_buckets(
        FeatureEncoder(buckets=16).with_buckets(plans.training_features(spark, odd_dir))
    )
    rows = encoder.with_vectors(df.withColumnRenamed("vector", "assembled")).collect()
    assert rows and all(
        (row.assembled.toArray() == row.vector.toArray()).all() for row in rows
    )


def test_ablation_variants_share_one_hashing_pass(spark, odd_dir, monkeypatch):
    hashers = []
    original_transform = FeatureHasher.transform
    monkeypatch.setattr(
        FeatureHasher,
        "transform",
        lambda *args: hashers.append(args[0]) or original_transform(*args),
    )
    evaluation.compare_id_features(
        plans.training_features(spark, odd_dir),
        ModelSettings(FeatureEncoder(buckets=64)),
    )
    assert [set(hasher.getInputCols()) for hasher in hashers] == [
        {"User_id", "Merchant_id", "Coupon_id"}
    ]


def test_cache_capacity_limits_concurrent_fits(spark, monkeypatch):
    monkeypatch.setattr(fitting, "CACHED_ROWS_PER_CORE", 10)
    cores = spark.sparkContext.defaultParallelism
    assert [
        fitting.max_concurrent_fits(spark.range(cores * row_count))
        for row_count in (2, 5, 30)
    ] == [5, 2, 1]
