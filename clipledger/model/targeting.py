"""Use predictions to forecast redemptions per merchant and select users for reminders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.operators.events import filter_not_null
from clipledger.operators.ordering import REPORT_LENGTH, top_rows


def expected_redemptions(predictions: DataFrame) -> DataFrame:
    """Return the expected redemption count and rate for each merchant's scored receipts."""
    return (
        filter_not_null(predictions, "merchant_id")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("receipts"),
            F.sum("probability").alias("expected_redemptions"),
        )
        .withColumn("expected_rate", F.col("expected_redemptions") / F.col("receipts"))
    )


def top_users_per_coupon(
    predictions: DataFrame, top_n: int = REPORT_LENGTH
) -> DataFrame:
    """Return the ``top_n`` recipients of each coupon, ranked by their highest redemption probability."""
    max_probability = F.max("probability").alias("probability")
    user_scores = (
        filter_not_null(predictions, "user_id")
        .groupBy("coupon_id", "user_id")
        .agg(max_probability)
    )
    user_counts = user_scores.groupBy("coupon_id").agg(
        F.count("probability").alias("receivers")
    )
    top_users = top_rows(
        user_scores, [F.desc("probability"), F.asc("user_id")], top_n, per="coupon_id"
    )
    return top_users.join(user_counts, "coupon_id").select(
        "coupon_id", "place", "user_id", "probability", "receivers"
    )
