"""The baseline a model must beat: score each receipt with its merchant's historical redemption rate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.model.features import HOLDOUT_START, is_redeemed, received_before


def merchant_rate_scores(
    features: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the score counts of training receipts on or after ``holdout_start``; unknown merchants score 0.

    A single aggregation counts each merchant's historical and holdout receipts, which avoids a join.
    """
    is_historical = received_before(holdout_start)
    merchant_stats = features.groupBy("merchant_id").agg(
        F.try_divide(
            F.count_if(is_historical & is_redeemed()), F.count_if(is_historical)
        ).alias("rate"),
        F.count_if(~is_historical & is_redeemed()).alias("positives"),
        F.count_if(~is_historical & ~is_redeemed()).alias("negatives"),
    )
    score = F.coalesce(
        F.when(F.col("merchant_id").isNotNull(), F.col("rate")), F.lit(0.0)
    )
    return (
        merchant_stats.filter(F.col("positives") + F.col("negatives") > 0)
        .groupBy(score.alias("score"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
