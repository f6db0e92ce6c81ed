"""Test the packed batch cache used for incremental training."""

from contextlib import closing

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipledger import plans
from clipledger.model import evidence, logistic
from clipledger.model.batches import PackedBatch
from clipledger.model.incremental import Belief
from clipledger.model.vectors import FeatureEncoder
from clipledger.session import materialize

ENCODING = FeatureEncoder(buckets=16)
INITIAL_BELIEF = Belief.around(
    logistic.RedemptionModel.constant(logistic.ModelSettings(ENCODING))
)


@pytest.fixture
def scored(spark, odd_dir):
    return materialize(INITIAL_BELIEF.score(plans.training_features(spark, odd_dir)))


def test_packed_batch_sums_match_dataframe_sums(spark, scored):
    weights = np.linspace(-0.01, 0.01, 8)
    delta = np.linspace(-1, 1, 16)
    adjusted_df = logistic.add_id_effect(
        scored,
        logistic.bucket_arrays_to_table(spark, weight=delta),
        F.col("merchant_id_bucket"),
    )
    per_bucket = logistic.bucket_table_to_arrays(
        evidence.bucket_sums(adjusted_df, F.col("user_id_bucket"), weights), ENCODING
    )
    with closing(PackedBatch(scored, ENCODING)) as batch:
        packed_sums = [
            *batch.term_sums(weights),
            *batch.bucket_sums("user_id", weights, {"merchant_id": delta}),
        ]
    for actual, expected in zip(
        packed_sums,
        [*evidence.term_sums(scored, weights), *per_bucket.values()],
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_learn_reads_each_row_once_and_unpersists_cache(spark, scored):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda label: read_count.add(1) or label, "double")
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    posterior = INITIAL_BELIEF.learn(scored.withColumn("label", counting_udf("label")))
    assert read_count.value == posterior.model.rows == scored.count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
