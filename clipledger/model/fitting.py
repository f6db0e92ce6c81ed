"""Train the redemption model with MLlib."""

import logging
import math
from dataclasses import replace
from functools import cache, partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clipledger.functions.parsing import is_finite
from clipledger.model.evidence import evidence_of
from clipledger.model.features import (
    NUMERIC_FEATURES,
    count_feature_combinations,
    is_redeemed,
)
from clipledger.model.logistic import DEFAULT_SETTINGS, ModelSettings, RedemptionModel
from clipledger.model.vectors import FeatureEncoder
from clipledger.operators.skew import row_weight
from clipledger.session import default_settings, materialize

log = logging.getLogger(__name__)

# Each task sends a full-width gradient per iteration, so avoid small tasks and limit the tree aggregation
# fan-in to a few dozen gradients. Task size also needs an upper bound: every iteration rereads all of a task's
# examples from a single cached block, which is either entirely in memory or entirely on disk.
MIN_TASK_ROWS, MAX_TASK_ROWS = 100_000, 1_500_000
GRADIENTS_PER_MERGE = 32

# A ledger row takes about ten bytes in Parquet, so Spark's default split size would exceed MAX_TASK_ROWS.
SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": 8 * 2**20}

# Each running fit caches its own copy of the examples on the executors, at about 120 bytes per row.
CACHED_ROWS_PER_CORE = 5_000_000


def fit(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> RedemptionModel:
    """Fit a redemption model on the output of ``training_features``."""
    return fit_examples(store_examples(features, settings.encoding), settings)


def fit_without_ids(
    features: DataFrame, penalty: float = DEFAULT_SETTINGS.penalty
) -> RedemptionModel:
    """Fit to convergence on numeric features only, iterating over weighted feature combinations instead of receipts."""
    settings = ModelSettings(
        FeatureEncoder(id_columns=()), penalty, max_iterations=500, tolerance=1e-12
    )
    return fit_examples(
        store_examples(count_feature_combinations(features), settings.encoding),
        settings,
    )


def store_examples(
    features: DataFrame, encoding: FeatureEncoder, *kept: str
) -> DataFrame:
    """Materialize the encoded examples and the ``kept`` columns so later passes and retries do not rehash ids."""
    copies = row_weight(features).alias("copies")
    examples = store_in_small_partitions(
        encoding.with_vectors(features).select("vector", "label", copies, *kept)
    )
    return examples.withColumns(encoding.numeric_features("vector"))


def store_in_small_partitions(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in partitions of at most about ``MAX_TASK_ROWS`` rows to bound downstream task size.

    Small input splits are usually enough. When they are not, as with large row groups or gzip files,
    the data is repartitioned once and reused by every fit that reads it.
    """
    with default_settings(rows.sparkSession, SPLIT_SETTINGS):
        df = materialize(rows)
    stats = _compute_partition_stats(df)
    if stats.largest_part <= MAX_TASK_ROWS:
        return df
    num_partitions = max(
        _min_task_count(df, stats), math.ceil(stats.examples / MAX_TASK_ROWS)
    )
    partition_id = (_row_no() + F.spark_partition_id()) % num_partitions
    return materialize(
        df.withColumn("_part", partition_id.cast("int"))
        .repartitionById(num_partitions, "_part")
        .drop("_part")
    )


def fit_examples(
    examples: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> RedemptionModel:
    """Fit a model on all or part of the output of ``store_examples``, weighting each row by ``copies``.

    Returns a constant model unless both classes are present. Computing the posterior precision takes another
    pass over the examples, so it is deferred until the model is saved or trained incrementally.
    """
    stats = _compute_training_stats(examples)
    if not 0 < stats.positives < stats.rows:
        log.warning(
            "%d of %d training receipts were redeemed; the model is a constant",
            stats.positives,
            stats.rows,
        )
        return RedemptionModel.constant(settings, stats.rows, stats.positives)

    # MLlib assumes reliability weights, not frequency weights, when estimating the variances that scale the penalty.
    # This factor converts them back to sample variances; it is 1 for unweighted rows.
    variance_correction = (stats.rows - stats.squared_copies / stats.rows) / (
        stats.rows - 1
    )
    train_df, num_tasks = _deal(examples.select("vector", "label", "copies"), stats)
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="copies",
        regParam=settings.penalty * variance_correction,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        aggregationDepth=max(2, math.ceil(math.log(num_tasks, GRADIENTS_PER_MERGE))),
    )
    lr_model = estimator.fit(
        _mask_degenerate_features(train_df, settings.encoding, stats.measurable)
    )
    bucket_weights, coefficients = np.split(
        lr_model.coefficients.toArray(), [settings.encoding.id_positions]
    )
    term_weights = np.append(coefficients, lr_model.intercept)
    model = RedemptionModel(
        settings, bucket_weights, term_weights, stats.rows, stats.positives
    )
    return replace(model, evidence=cache(partial(evidence_of, model, examples)))


def max_concurrent_fits(examples: DataFrame) -> int:
    """Estimate how many fits on the materialized ``examples`` can run concurrently without cache eviction."""
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    return max(1, num_cores * CACHED_ROWS_PER_CORE // max(1, examples.count()))


def _compute_training_stats(examples: DataFrame) -> Row:
    copies = F.col("copies")
    sum_inputs = {
        "rows": copies,
        "positives": F.when(is_redeemed(), copies),
        "squared_copies": copies**2,
    }
    has_variance = [
        (F.min(name) < F.max(name)) & is_finite(F.var_pop(name) * F.sum(copies))
        for name in NUMERIC_FEATURES
    ]
    return _compute_partition_stats(
        examples,
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in sum_inputs.items()
        ),
        F.array(*has_variance).alias("measurable"),
    )


def _compute_partition_stats(examples: DataFrame, *extra_aggs: Column) -> Row:
    """Compute the row count (``examples``), max partition size (``largest_part``) and ``extra_aggs`` in one pass."""
    max_size = F.coalesce(F.max("_row_no"), F.lit(0)).alias("largest_part")
    return (
        examples.withColumn("_row_no", _row_no())
        .agg(F.count("*").alias("examples"), max_size, *extra_aggs)
        .first()
    )


def _row_no() -> Column:
    """Return the 1-based row number within a partition, from the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id() % 2**33 + 1


def _mask_degenerate_features(
    examples: DataFrame, encoding: FeatureEncoder, is_usable: list[bool]
) -> DataFrame:
    """Zero out numeric features that are constant or whose variance overflows.

    MLlib fails on an overflowing variance. For a constant feature, rounding error can produce a tiny nonzero
    variance, which MLlib would scale up into an arbitrary weight.
    """
    if all(is_usable):
        return examples
    mask = Vectors.dense(np.append(np.ones(encoding.id_positions), is_usable))
    transformer = ElementwiseProduct(
        scalingVec=mask, inputCol="_whole", outputCol="vector"
    )
    return transformer.transform(examples.withColumnRenamed("vector", "_whole"))


def _deal(df: DataFrame, stats: Row) -> tuple[DataFrame, int]:
    """Coalesce into partitions of at most about ``MAX_TASK_ROWS`` rows and return the result with its task count."""
    num_tasks = _min_task_count(df, stats)
    if stats.examples > MAX_TASK_ROWS:
        partitions_per_task = max(1, MAX_TASK_ROWS // stats.largest_part)
        num_tasks = max(
            num_tasks, math.ceil(df.rdd.getNumPartitions() / partitions_per_task)
        )
    return df.coalesce(num_tasks), num_tasks


def _min_task_count(examples: DataFrame, stats: Row) -> int:
    return min(
        examples.sparkSession.sparkContext.defaultParallelism,
        math.ceil(stats.examples / MIN_TASK_ROWS),
    )
