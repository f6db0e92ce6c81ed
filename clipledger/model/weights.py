"""Build human-readable tables of fitted model weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.model.diagnostics import id_buckets
from clipledger.model.logistic import TERMS, RedemptionModel, bucket_arrays_to_table
from clipledger.model.vectors import nonzero_positions
from clipledger.sources.schemas import ID_COLUMNS

INTERCEPT_POSITION = -1


def get_active_weights(model: RedemptionModel, examples: DataFrame) -> DataFrame:
    """Return the weight and nonzero row count of the intercept and each vector position used in ``examples``."""
    *coefficients, intercept = model.term_weights.tolist()
    weights = bucket_arrays_to_table(
        examples.sparkSession, weight=np.append(model.bucket_weights, coefficients)
    )
    positions = F.explode(
        F.array_append(nonzero_positions("vector"), INTERCEPT_POSITION)
    ).alias("feature_position")
    default_weight = F.when(
        F.col("feature_position") == INTERCEPT_POSITION, intercept
    ).otherwise(0.0)
    return (
        examples.select(positions)
        .groupBy("feature_position")
        .agg(F.count("*").alias("nonzero_rows"))
        .join(
            weights.withColumnRenamed("bucket", "feature_position"),
            "feature_position",
            "left",
        )
        .withColumn("weight", F.coalesce("weight", default_weight))
    )


def id_effects(model: RedemptionModel, features: DataFrame) -> DataFrame:
    """Return the redemption ``odds_ratio`` for each id in ``features``.

    Ids that hash to the same bucket share a ratio, so it is specific to an id only when ``ids_in_bucket`` is 1.
    """
    encoding = model.settings.encoding
    unused_ids = {
        column: F.lit(None).cast("string")
        for column in ID_COLUMNS
        if column not in encoding.id_columns
    }
    odds_ratio = F.exp(F.coalesce("weight", F.lit(0.0))).alias("odds_ratio")
    return (
        id_buckets(features.withColumns(unused_ids), encoding.buckets)
        .join(
            F.broadcast(
                bucket_arrays_to_table(
                    features.sparkSession, weight=model.bucket_weights
                )
            ),
            "bucket",
            "left",
        )
        .select("id_column", "id_value", "row_count", "ids_in_bucket", odds_ratio)
    )


def build_coefficient_table(spark: SparkSession, model: RedemptionModel) -> DataFrame:
    """Return the intercept and unstandardised numeric feature coefficients. All are null for a constant model."""
    weights = pa.array(
        model.term_weights if model.saw_both_labels else [None] * len(TERMS),
        pa.float64(),
    )
    return spark.createDataFrame(pa.table({"term": TERMS, "weight": weights}))
