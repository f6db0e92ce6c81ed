"""ROC curves and AUC: the probability that a positive scores higher than a negative, with ties counting as half.

The metrics take *score counts*: one row per group and distinct ``score``, with its ``positives`` and
``negatives``. Tied scores are therefore aggregated before any sort.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.operators.ordering import (
    repartition_by_range_id,
    with_running_totals,
    with_range_ids,
)
from clipledger.operators.skew import row_weight


def score_counts(
    df: DataFrame, score: Column, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives per ``by`` group and distinct score, applying row weights."""
    return df.groupBy(*by, score.alias("score")).agg(
        F.sum(F.when(is_positive, row_weight(df)).otherwise(0)).alias("positives"),
        F.sum(F.when(~is_positive, row_weight(df)).otherwise(0)).alias("negatives"),
    )


def exact_auc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc`` per group; ``auc`` is null if either count is 0.

    Scores are range-partitioned to spread large groups across tasks. Pairs within a range are counted locally,
    and pairs across ranges are derived from the range totals, which have one row per range and group.
    """
    partitioned = repartition_by_range_id(with_range_ids(counts, [*by, "score"]))
    range_totals = _merge_in_order(
        partitioned.withColumn("wins", _tied_wins()), [*by, "_range"], "score"
    )
    return _merge_in_order(range_totals, by, "_range").select(
        *by, "positives", "negatives", _auc()
    )


def binned_auc(
    counts: DataFrame, *, bins: int = 10_000, tolerance: float = 0.005
) -> DataFrame:
    """Approximate ``exact_auc`` for a single group of scores in [0, 1] by binning most scores first.

    Only pairs in the same bin contribute error. The ``k`` bins with the most pairs keep their exact scores. The
    remaining bins together hold at most ``1 / k`` of the pairs, each counted as a tie, so ``k`` depends only on
    ``tolerance`` and the error bound holds for any score distribution.
    """
    binned = counts.withColumn("bin", F.floor(F.col("score") * bins))
    histogram = binned.groupBy("bin").agg(*_label_sum_aggs())
    top_bins = histogram.orderBy(_pair_count().desc(), "bin").limit(
        math.ceil(0.5 / tolerance)
    )
    flagged = binned.join(
        F.broadcast(top_bins.select("bin", F.lit(True).alias("kept_apart"))),
        "bin",
        "left",
    )
    binned_score = F.struct(
        "bin", F.when(F.col("kept_apart"), F.col("score")).alias("within")
    ).alias("score")
    return exact_auc(flagged.groupBy(binned_score).agg(*_label_sum_aggs()))


def roc_curve(counts: DataFrame) -> DataFrame:
    """Return one ROC point per score, ranked by descending score, with the cumulative trapezoidal area."""
    order_by = [F.desc("score")]
    measures = {
        "place": F.lit(1),
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    trapezoid_area = F.col("negatives") * (
        F.col("true_positives") - F.col("positives") / 2
    )
    points = with_running_totals(
        with_running_totals(counts, order_by, measures),
        order_by,
        {"area": trapezoid_area},
    )
    total_pairs = F.col("true_positives_total").cast("double") * F.col(
        "false_positives_total"
    )
    return points.select(
        "place",
        "score",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "true_positives_total").alias("tpr"),
        F.try_divide("false_positives", "false_positives_total").alias("fpr"),
        F.try_divide("area", total_pairs).alias("area_so_far"),
    )


def _merge_in_order(
    partial_counts: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge partial counts by ascending score. Each row's positives are concordant with all preceding negatives."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_negatives = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives")
    ).cast("double")
    u_statistic = F.sum(F.col("wins") + F.col("positives") * F.col("beaten")).alias(
        "wins"
    )
    return (
        partial_counts.withColumn("beaten", preceding_negatives)
        .groupBy(*by)
        .agg(*_label_sum_aggs(), u_statistic)
    )


def _label_sum_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("positives", "negatives")
    ]


def _pair_count() -> Column:
    """Count positive-negative pairs as a double, since billions of rows can overflow a 64-bit pair count."""
    return F.col("positives").cast("double") * F.col("negatives")


def _tied_wins() -> Column:
    return _pair_count() / 2


def _auc() -> Column:
    return F.try_divide("wins", _pair_count()).alias("auc")
