"""Cluster merchants by their distribution of negative, normal and positive samples."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.functions.samples import SAMPLE_CLASSES, sample_total
from clipledger.session import materialize

SHARE_COLUMNS = tuple(f"{name}_share" for name in SAMPLE_CLASSES)
MAX_KMEANS_ATTEMPTS = 20


def segment_merchants(
    counts: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Return the three class shares and k-means ``segment`` for each merchant in ``counts`` that has samples.

    Merchants with identical shares are clustered as one weighted point. If there are at most ``num_segments``
    distinct points, each one gets its own segment.
    """
    share_exprs = [
        (F.col(name) / sample_total()).alias(f"{name}_share") for name in SAMPLE_CLASSES
    ]
    merchants = materialize(
        counts.filter(sample_total() > 0).select("merchant_id", *share_exprs)
    )
    shares = F.array(*SHARE_COLUMNS)
    points = materialize(
        merchants.groupBy(*SHARE_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(shares))
    )
    first_points = sorted(
        row.mix for row in points.select(shares.alias("mix")).take(num_segments + 1)
    )
    if len(first_points) <= num_segments:
        position = F.array_position(
            F.lit(first_points).cast("array<array<double>>"), shares
        )
        return merchants.withColumn("segment", (position - 1).cast("int"))
    model = _fit_kmeans_with_restarts(points, num_segments, seed)
    return model.transform(
        merchants.withColumn("features", array_to_vector(shares))
    ).drop("features")


def _fit_kmeans_with_restarts(
    points: DataFrame, num_segments: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialisation leaves a cluster empty."""
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=300,
            tol=1e-5,
            seed=seed + attempt,
        )
        model = estimator.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise RuntimeError(
        f"k-means left one of {num_segments} segments empty in all of {MAX_KMEANS_ATTEMPTS} starts"
    )
