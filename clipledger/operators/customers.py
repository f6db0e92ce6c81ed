"""User behavior metrics across channels and repeat visits to a merchant.

To limit skew, events are aggregated to one row per day before any window function runs, and channels are unioned
and grouped instead of joined. Even for the most active user, a window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.parsing import parse_day
from clipledger.functions.samples import (
    REDEMPTION_WINDOW_DAYS,
    sample_class_conditions,
    within_window,
)
from clipledger.operators.events import filter_not_null, get_purchases, receipts
from clipledger.operators.redemption import redemption_rate, redemption_sum_aggs
from clipledger.operators.skew import find_hot_keys
from clipledger.session import tasks_for

# Maps each online sample class to its habit label, in descending order of priority.
ONLINE_HABITS = {"positive": "coupon_buyer", "normal": "buyer", "negative": "collector"}


def channel_consumption(online: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count online and in-store samples per user. Any non-null date counts, even if it is invalid."""

    def tag_channel(df: DataFrame, channel: str) -> DataFrame:
        return filter_not_null(df, "user_id").select(
            "user_id", "coupon_id", "date_used", F.lit(channel).alias("channel")
        )

    count_aggs = [
        F.count_if((F.col("channel") == channel) & condition).alias(f"{channel}_{name}")
        for channel in ("online", "offline")
        for name, condition in sample_class_conditions().items()
    ]
    return (
        tag_channel(online, "online")
        .unionByName(tag_channel(ledger, "offline"))
        .groupBy("user_id")
        .agg(*count_aggs)
    )


def redemption_by_habit(online: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute in-store redemption rates by the user's highest-priority online habit, defaulting to ``none``."""
    online_flags = filter_not_null(online, "user_id").select(
        "user_id",
        *(
            condition.alias(name)
            for name, condition in sample_class_conditions().items()
        ),
    )
    offline_receipts = receipts(filter_not_null(ledger, "user_id")).select(
        "user_id", "redeemed"
    )
    user_stats = (
        online_flags.unionByName(offline_receipts, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            *(F.bool_or(name).alias(name) for name in ONLINE_HABITS),
            F.count("redeemed").alias("receipts"),
            F.count_if("redeemed").alias("redeemed"),
        )
    )
    habit = F.coalesce(
        *(F.when(F.col(name), label) for name, label in ONLINE_HABITS.items()),
        F.lit("none"),
    )
    return (
        user_stats.filter(F.col("receipts") > 0)
        .groupBy(habit.alias("online_habit"))
        .agg(F.count("*").alias("receivers"), *redemption_sum_aggs())
        .select("*", redemption_rate())
    )


def redemption_by_familiarity(ledger: DataFrame) -> DataFrame:
    """Compute redemption rates by the user's number of prior purchase days at the merchant.

    Few user-merchant pairs have more than one event per day, so map-side aggregation would fill each scan task's
    memory without reducing the shuffle. Only hot keys are pre-aggregated.
    """
    key_cols = ["user_id", "merchant_id"]
    valid_rows = filter_not_null(ledger, *key_cols)
    hot_keys = find_hot_keys(valid_rows, key_cols)
    hot_events, other_events = (
        _build_user_merchant_events(valid_rows.join(hot_keys, key_cols, how))
        for how in ("left_semi", "left_anti")
    )
    daily_stats = _aggregate_by_day(
        other_events.unionByName(_aggregate_by_day(hot_events)).repartition(
            tasks_for(ledger), *key_cols
        )
    )
    prior_days_window = (
        Window.partitionBy("user_id", "merchant_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_stats.withColumn(
            "prior_purchase_days", F.count_if("bought").over(prior_days_window)
        )
        .filter(F.col("receipts") > 0)
        .groupBy("prior_purchase_days")
        .agg(*redemption_sum_aggs())
        .select("*", redemption_rate())
    )


def return_rates(
    ledger: DataFrame, within_days: int = REDEMPTION_WINDOW_DAYS
) -> DataFrame:
    """Compute the share of visits followed by a repeat visit within ``within_days``, by merchant and coupon use."""
    visits = (
        get_purchases(filter_not_null(ledger, "user_id", "merchant_id"))
        .groupBy("user_id", "merchant_id", "used_on")
        .agg(F.bool_or("with_coupon").alias("with_coupon"))
    )
    next_visit = F.lead("used_on").over(
        Window.partitionBy("user_id", "merchant_id").orderBy("used_on")
    )
    return (
        visits.withColumn("followed", F.datediff(next_visit, "used_on") <= within_days)
        .groupBy("merchant_id", "with_coupon")
        .agg(
            F.count("*").alias("visits"),
            F.count_if("followed").alias("followed_visits"),
        )
        .withColumn("return_rate", F.col("followed_visits") / F.col("visits"))
    )


def _build_user_merchant_events(ledger: DataFrame) -> DataFrame:
    parsed = ledger.withColumns(
        {
            "received_on": F.when(
                F.col("coupon_id").isNotNull(), parse_day(F.col("date_received"))
            ),
            "used_on": parse_day(F.col("date_used")),
        }
    )
    events = parsed.select(
        "*", F.posexplode(F.array("received_on", "used_on")).alias("position", "day")
    )
    is_receipt = F.col("position") == 0
    return filter_not_null(events, "day").select(
        "user_id",
        "merchant_id",
        "day",
        is_receipt.cast("long").alias("receipts"),
        (is_receipt & within_window(F.datediff("used_on", "received_on")))
        .cast("long")
        .alias("redeemed"),
        (~is_receipt).alias("bought"),
    )


def _aggregate_by_day(events: DataFrame) -> DataFrame:
    grouped = events.groupBy("user_id", "merchant_id", "day")
    return grouped.agg(*redemption_sum_aggs(), F.bool_or("bought").alias("bought"))
