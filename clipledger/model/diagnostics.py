"""Profile the model's input features before training."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipledger.model.features import (
    NUMERIC_FEATURES,
    count_feature_combinations,
    is_redeemed,
)
from clipledger.model.vectors import HASH_BUCKETS, FeatureEncoder
from clipledger.operators.events import filter_not_null
from clipledger.operators.roc import exact_auc, score_counts
from clipledger.operators.skew import skew_aware_join
from clipledger.session import materialize
from clipledger.sources.schemas import ID_COLUMNS

PROFILED_WIDTHS = (4_096, 65_536, 262_144, 4_194_304)


def id_counts(features: DataFrame) -> DataFrame:
    """Return the ``row_count`` of every distinct ``id_value`` in each ``id_column``."""
    ids = filter_not_null(features.select(_unpivot_ids()), "id_value")
    return ids.groupBy("id_column", "id_value").agg(F.count("*").alias("row_count"))


def id_buckets(features: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Return each id's hash ``bucket`` and the number of ids in it. Each id is hashed once, after aggregation."""
    ids_in_bucket = (
        F.count("*").over(Window.partitionBy("bucket")).alias("ids_in_bucket")
    )
    return _hashed_ids(features, num_buckets).select(
        "id_column", "id_value", "bucket", "row_count", ids_in_bucket
    )


def collision_profile(
    features: DataFrame, widths: Sequence[int] = PROFILED_WIDTHS
) -> DataFrame:
    """Compute hash collision statistics for each bucket count in ``widths``.

    Ids are hashed once, at the least common multiple of the widths. Each width's buckets are then derived by modulo.
    """
    lcm_buckets = _hashed_ids(features, math.lcm(*widths)).groupBy("bucket").count()
    bucket_sizes = (
        lcm_buckets.withColumn("bucket_count", F.explode(F.lit(list(widths))))
        .groupBy("bucket_count", F.col("bucket") % F.col("bucket_count"))
        .agg(F.sum("count").alias("ids"))
        .select("bucket_count", "ids")
    )
    num_ids = F.col("ids")
    return (
        bucket_sizes.unionByName(
            _build_placeholder_rows(
                features.sparkSession, "bucket_count", widths
            ).withColumn("ids", F.lit(0))
        )
        .groupBy("bucket_count")
        .agg(
            F.sum(num_ids).alias("id_count"),
            F.count_if(num_ids > 0).alias("used_buckets"),
            F.sum(F.when(num_ids > 1, num_ids).otherwise(0)).alias("colliding_ids"),
            F.max(num_ids).alias("largest_bucket"),
        )
    )


def feature_statistics(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute summary statistics for each numeric feature in each named dataset, in one pass per dataset."""
    return reduce(
        DataFrame.unionByName,
        (_describe_features(name, features) for name, features in datasets.items()),
    )


def feature_shift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Measure the distribution shift of each numeric feature between the training and scoring data.

    ``shifted_share`` is the total variation distance: the fraction of scoring rows that would have to change value
    for the distributions to match. ``unseen_share`` is the fraction with a value not seen in training. Null counts as
    a distinct value.
    """
    training_count = F.col("training")
    scoring_count = F.col("scoring")
    combined = training.select(
        *NUMERIC_FEATURES, F.lit(True).alias("trains")
    ).unionByName(scoring.select(*NUMERIC_FEATURES, F.lit(False).alias("trains")))
    counts = F.count_if("trains").alias("training"), F.count_if(~F.col("trains")).alias(
        "scoring"
    )
    sums = F.sum(training_count).alias("training"), F.sum(scoring_count).alias(
        "scoring"
    )
    combination_counts = materialize(combined.groupBy(*NUMERIC_FEATURES).agg(*counts))
    training_total, scoring_total = (
        F.lit(total or 0) for total in combination_counts.agg(*sums).first()
    )
    abs_diff = F.abs(
        F.try_divide(training_count, training_total)
        - F.try_divide(scoring_count, scoring_total)
    )
    unseen = F.sum(F.when(training_count == 0, scoring_count).otherwise(0))
    return (
        combination_counts.unpivot(
            ["training", "scoring"], list(NUMERIC_FEATURES), "feature_name", "value"
        )
        .groupBy("feature_name", "value")
        .agg(*sums)
        .groupBy("feature_name")
        .agg(
            (F.sum(abs_diff) / 2).alias("shifted_share"),
            F.try_divide(unseen, scoring_total).alias("unseen_share"),
        )
    )


def single_feature_auc(features: DataFrame) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature, using its value as the score."""
    values = count_feature_combinations(features).unpivot(
        ["label", "copies"], list(NUMERIC_FEATURES), "feature_name", "score"
    )
    placeholders = _build_placeholder_rows(
        features.sparkSession, "feature_name", NUMERIC_FEATURES
    )
    scored = values.unionByName(placeholders, allowMissingColumns=True)
    return exact_auc(
        score_counts(scored, F.col("score"), is_redeemed(), ["feature_name"]),
        ["feature_name"],
    )


def id_coverage(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Count scoring rows by whether their user, merchant and coupon ids were seen in training.

    All three id columns are looked up in one join, so the training data is scanned only once.
    """
    known_ids = materialize(
        id_counts(training).select("id_column", "id_value", F.lit(True).alias("known"))
    )
    id_triples = materialize(
        scoring.groupBy(*ID_COLUMNS).agg(F.count("*").alias("receipts"))
    )
    scoring_ids = filter_not_null(id_triples.select("*", _unpivot_ids()), "id_value")
    flags = {column: f"{column.removesuffix('_id')}_known" for column in ID_COLUMNS}
    is_known = F.col("known").isNotNull()
    combinations = (
        skew_aware_join(scoring_ids, known_ids, ["id_column", "id_value"])
        .groupBy(*ID_COLUMNS, "receipts")
        .agg(
            *(
                F.bool_or(is_known & (F.col("id_column") == column)).alias(flag)
                for column, flag in flags.items()
            )
        )
        .groupBy(*flags.values())
        .agg(F.sum("receipts").alias("receipts"))
    )
    total_window = (
        Window.partitionBy()
    )  # At most eight rows, so a single partition is safe.
    return combinations.withColumn(
        "receipt_share", F.col("receipts") / F.sum("receipts").over(total_window)
    )


def _unpivot_ids() -> Column:
    pairs = (expr for column in ID_COLUMNS for expr in (F.lit(column), F.col(column)))
    return F.stack(F.lit(len(ID_COLUMNS)), *pairs).alias("id_column", "id_value")


def _hashed_ids(features: DataFrame, num_buckets: int) -> DataFrame:
    return FeatureEncoder(buckets=num_buckets).with_bucket(
        id_counts(features), F.col("id_column"), F.col("id_value")
    )


def _build_placeholder_rows(
    spark: SparkSession, name: str, values: Sequence
) -> DataFrame:
    """Build one row per value, so a report's fixed groups appear even when they have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def _describe_features(dataset_name: str, features: DataFrame) -> DataFrame:
    stats = [
        F.struct(
            F.lit(dataset_name).alias("data_set"),
            F.lit(name).alias("feature_name"),
            F.count(name).alias("value_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_dev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in NUMERIC_FEATURES
    ]
    return features.agg(F.array(*stats).alias("described")).select(
        F.inline("described")
    )
