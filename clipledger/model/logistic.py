"""The logistic regression model for coupon redemption: weights, scoring and persistence.

Scoring joins each row's buckets to a broadcast table with at most one row per bucket, regardless of ledger size.
MLlib's built-in scoring would scan all weights for every row whenever they are stored as a sparse vector.
"""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger import files
from clipledger.functions.formatting import DECIMALS
from clipledger.model.features import NUMERIC_FEATURES, scoring_features
from clipledger.model.vectors import FeatureEncoder, nonzero_entries, nonzero_positions
from clipledger.sources.schemas import RECEIPT_KEY

# Model terms other than the hash buckets.
TERMS = (*NUMERIC_FEATURES, "intercept")

# Training and scoring broadcast the weights; this limit keeps them within 64 MiB.
MAX_BUCKETS = 2**23


@dataclass(frozen=True)
class ModelSettings:
    """Feature encoding and training hyperparameters. ``penalty`` is the L2 strength on standardised features."""

    encoding: FeatureEncoder = field(default_factory=FeatureEncoder)
    penalty: float = 0.01
    max_iterations: int = 50
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if self.encoding.buckets > MAX_BUCKETS:
            raise ValueError(
                f"a model can have at most {MAX_BUCKETS} buckets, not {self.encoding.buckets}"
            )


DEFAULT_SETTINGS = ModelSettings()


class PosteriorPrecision(NamedTuple):
    """Precision accumulated from training data: the full loss Hessian for the terms, its diagonal for the buckets."""

    terms: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True, eq=False)
class RedemptionModel:
    """Weights for the hash buckets and ``TERMS``, with the training settings and row counts.

    ``evidence()`` returns the posterior precision needed for incremental training, or None if it is unavailable.
    """

    settings: ModelSettings
    bucket_weights: np.ndarray
    term_weights: np.ndarray
    rows: int
    positives: int
    evidence: Callable[[], PosteriorPrecision | None] = field(
        default=lambda: None, repr=False
    )

    @classmethod
    def constant(
        cls, settings: ModelSettings, rows: int = 0, positives: int = 0
    ) -> "RedemptionModel":
        """Create an intercept-only model that predicts the smoothed redemption rate for every receipt."""
        term_weights = np.append(
            np.zeros(len(NUMERIC_FEATURES)),
            np.log((positives + 1) / (rows - positives + 1)),
        )
        zeros = np.zeros(settings.encoding.id_positions)
        return cls(settings, zeros, term_weights, rows, positives).backed_by(
            PosteriorPrecision(0 * np.eye(len(TERMS)), zeros)
        )

    def backed_by(self, precision: PosteriorPrecision) -> "RedemptionModel":
        """Return a copy of the model with the given posterior precision."""
        return replace(self, evidence=lambda: precision)

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data contained both classes."""
        return 0 < self.positives < self.rows

    def score(self, features: DataFrame) -> DataFrame:
        """Add the ``probability`` of redemption to training or scoring features."""
        return self.score_encoded(self.settings.encoding.encode(features), "hashed_ids")

    def score_encoded(
        self, encoded: DataFrame, vector_col: str = "vector"
    ) -> DataFrame:
        """Score rows with feature defaults filled in, then drop ``vector_col``, which must start with the hashed ids."""
        df = self.with_id_effect(encoded, vector_col)
        return df.withColumn("probability", probability(self.term_weights)).drop(
            vector_col, "id_effect"
        )

    def with_id_effect(self, encoded: DataFrame, vector_col: str) -> DataFrame:
        """Add the summed weights of the buckets in ``vector_col`` as ``id_effect``."""
        df = encoded.withColumn("id_effect", F.lit(0.0))
        if self.bucket_weights.any():
            weights = bucket_arrays_to_table(
                encoded.sparkSession, weight=self.bucket_weights
            )
            for slot in range(len(self.settings.encoding.id_columns)):
                bucket = F.get(nonzero_positions(vector_col), slot)
                id_count = F.get(nonzero_entries(vector_col), slot)
                df = add_id_effect(df, weights, bucket, id_count)
        return df

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return the key and six-decimal ``probability`` of each receipt in a batch or stream of in-store rows."""
        rounded = F.round("probability", DECIMALS).alias("probability")
        return self.score(scoring_features(rows)).select(*RECEIPT_KEY, rounded)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``. Readers see the previous one until the save completes."""
        table_name = f"buckets-{uuid.uuid4().hex}.parquet"
        precision = self.evidence()
        bucket_arrays = {"weight": self.bucket_weights} | (
            {"evidence": precision.buckets} if precision else {}
        )
        bucket_arrays_to_table(spark, **bucket_arrays).write.parquet(
            files.join_path(model_dir, table_name)
        )
        metadata = {
            "settings": asdict(self.settings),
            "bucket_weights": table_name,
            "term_weights": dict(zip(TERMS, self.term_weights.tolist(), strict=True)),
            "term_evidence": precision and precision.terms.tolist(),
            "rows": self.rows,
            "positives": self.positives,
        }
        versions_dir = files.join_path(model_dir, "versions")
        latest = files.read_latest_version(spark, versions_dir)
        files.publish_version(
            spark, versions_dir, latest["version"] + 1 if latest else 0, metadata
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a saved model."""
        return (
            files.read_latest_version(spark, files.join_path(model_dir, "versions"))
            is not None
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RedemptionModel":
        """Load the latest model version from ``model_dir``."""
        metadata = files.read_latest_version(
            spark, files.join_path(model_dir, "versions")
        )
        if metadata is None:
            raise FileNotFoundError(f"no model has been saved in {model_dir}")
        encoder_config = metadata["settings"].pop("encoding")
        encoding = FeatureEncoder(
            tuple(encoder_config["id_columns"]), encoder_config["buckets"]
        )
        bucket_arrays = bucket_table_to_arrays(
            spark.read.parquet(files.join_path(model_dir, metadata["bucket_weights"])),
            encoding,
        )
        model = cls(
            ModelSettings(encoding, **metadata["settings"]),
            bucket_arrays["weight"],
            np.array([metadata["term_weights"][term] for term in TERMS]),
            metadata["rows"],
            metadata["positives"],
        )
        if "evidence" not in bucket_arrays:
            return model
        return model.backed_by(
            PosteriorPrecision(
                np.array(metadata["term_evidence"]), bucket_arrays["evidence"]
            )
        )


def margin(term_weights: np.ndarray) -> Column:
    """Compute the log-odds of redemption from ``id_effect`` and numeric features with their defaults filled in."""
    *coefficients, intercept = term_weights.tolist()
    effects = (
        F.col(name) * coefficient
        for name, coefficient in zip(NUMERIC_FEATURES, coefficients, strict=True)
    )
    return sum(effects, F.col("id_effect") + intercept)


def probability(term_weights: np.ndarray) -> Column:
    """Apply the sigmoid to ``margin``. Falls back to 0.5 on NaN, as when features overflow in opposite directions."""
    return F.nanvl(1 / (1 + F.exp(-margin(term_weights))), F.lit(0.5))


def add_id_effect(
    rows: DataFrame, weights: DataFrame, bucket: Column, id_count: Column | int = 1
) -> DataFrame:
    """Look up ``bucket`` in a ``bucket_arrays_to_table`` result and add ``weight * id_count`` to ``id_effect``."""
    effect = F.col("id_effect") + F.coalesce(F.col("weight") * id_count, F.lit(0.0))
    joined_df = rows.withColumn("bucket", bucket).join(
        F.broadcast(weights), "bucket", "left"
    )
    return joined_df.withColumn("id_effect", effect).drop("bucket", "weight")


def bucket_arrays_to_table(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Convert per-bucket arrays to a DataFrame, omitting buckets that are zero in every array.

    The data is passed as a single row and then exploded, because query planning is slow with many literal rows.
    """
    buckets = np.flatnonzero(np.any(list(columns.values()), axis=0)).astype(np.int32)
    single_row = pa.table(
        {"bucket": [buckets]}
        | {name: [values[buckets]] for name, values in columns.items()}
    )
    return spark.createDataFrame(single_row).select(
        F.inline(F.arrays_zip("bucket", *columns))
    )


def bucket_table_to_arrays(
    df: DataFrame, encoding: FeatureEncoder
) -> dict[str, np.ndarray]:
    """Collect each value column into a dense array indexed by ``bucket``. Expects at most one row per bucket."""
    arrow_table = df.toArrow()
    buckets = arrow_table["bucket"].to_numpy()
    arrays = {
        name: np.zeros(encoding.id_positions) for name in df.columns if name != "bucket"
    }
    for name, values in arrays.items():
        values[buckets] = arrow_table[name].to_numpy()
    return arrays
