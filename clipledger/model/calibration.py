"""Compare predicted and actual redemption by score decile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipledger.model.features import is_redeemed
from clipledger.operators.ordering import with_running_totals
from clipledger.operators.roc import score_counts


def gain_deciles(scored: DataFrame) -> DataFrame:
    """Compute predicted and actual redemption per score decile, where decile 1 has the highest scores."""
    decile_counts = _split_into_deciles(
        score_counts(scored, F.col("probability"), is_redeemed())
    )
    mean = F.sum(F.col("score") * F.col("receipts")) / F.sum("receipts")
    deciles = decile_counts.groupBy("decile").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("redeemed").alias("redeemed"),
        # Clamp each mean to its decile's score range so floating-point error cannot invert deciles with tied scores.
        F.greatest(F.min("score"), F.least(F.max("score"), mean)).alias(
            "mean_probability"
        ),
    )
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_gain = F.try_divide(
        F.sum("redeemed").over(cumulative_window), F.sum("redeemed").over(total_window)
    )
    return deciles.withColumn("captured_share", cumulative_gain)


def _split_into_deciles(counts: DataFrame) -> DataFrame:
    """Return the ``receipts`` and ``redeemed`` counts that each score contributes to each ``decile``.

    Rows with tied scores form one group, covering ranks ``start`` (exclusive) to ``end`` (inclusive). If a group spans
    a decile boundary, its redeemed rows are split proportionally, as random tie-breaking would do on average.
    """
    size = F.col("positives") + F.col("negatives")
    groups = with_running_totals(counts, [F.desc("score")], {"end": size}).withColumn(
        "start", F.col("end") - size
    )
    first_decile = F.expr("10 * start div end_total + 1")
    last_decile = F.expr("10 * (end - 1) div end_total + 1")
    decile_start = F.expr("((decile - 1) * end_total + 9) div 10")
    decile_end = F.expr("(decile * end_total + 9) div 10")
    start_offset = F.greatest("start", decile_start) - F.col("start")
    end_offset = F.least("end", decile_end) - F.col("start")
    rate = F.col("positives") / size
    return groups.withColumn(
        "decile", F.explode(F.sequence(first_decile, last_decile))
    ).select(
        F.col("decile").cast("int"),
        "score",
        (end_offset - start_offset).alias("receipts"),
        (F.round(rate * end_offset) - F.round(rate * start_offset))
        .cast("long")
        .alias("redeemed"),
    )
