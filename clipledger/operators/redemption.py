"""In-store coupon redemption metrics by coupon, by offer and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.days import week_start
from clipledger.functions.discounts import (
    DISCOUNT_TERMS,
    is_threshold_offer,
    with_discount_terms,
)
from clipledger.functions.parsing import with_pushdown_barrier, parse_number
from clipledger.functions.samples import REDEMPTION_WINDOW_DAYS, within_window
from clipledger.operators.events import filter_not_null, receipts
from clipledger.operators.ordering import with_running_totals
from clipledger.operators.roc import exact_auc, score_counts

DISTANCE_BANDS = range(11)


def redemption_count_aggs() -> list[Column]:
    """Return aggregate expressions that count a group's ``receipts`` and how many were ``redeemed``."""
    return [F.count("*").alias("receipts"), F.count_if("redeemed").alias("redeemed")]


def redemption_sum_aggs() -> list[Column]:
    """Return aggregate expressions that sum the counts from ``redemption_count_aggs``."""
    return [F.sum("receipts").alias("receipts"), F.sum("redeemed").alias("redeemed")]


def redemption_rate() -> Column:
    """Compute the redemption rate from the columns produced by ``redemption_count_aggs``."""
    return (F.col("redeemed") / F.col("receipts")).alias("redemption_rate")


def coupon_outcomes(ledger: DataFrame) -> DataFrame:
    """Count each coupon's receipts by outcome: redeemed, used after the window, used before receipt, or unused."""
    delay = F.col("delay_days")
    outcomes = {
        "used_late": delay > REDEMPTION_WINDOW_DAYS,
        "used_early": delay < 0,
        "unused": delay.isNull(),
    }
    return (
        receipts(ledger)
        .groupBy("coupon_id")
        .agg(
            *redemption_count_aggs(),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
            F.count_distinct("user_id").alias("receivers"),
            F.avg(F.when(F.col("redeemed"), delay)).alias("mean_delay"),
        )
        .select(
            "coupon_id",
            "receipts",
            "receivers",
            "redeemed",
            *outcomes,
            redemption_rate(),
            "mean_delay",
        )
    )


def by_discount(ledger: DataFrame) -> DataFrame:
    """Return the terms and redemption rate per discount string. Each string is parsed once, after aggregation."""
    counts = receipts(ledger).groupBy("discount_rate").agg(*redemption_count_aggs())
    offers = with_discount_terms(counts)
    return offers.select(
        "discount_rate", *DISCOUNT_TERMS, "receipts", "redeemed", redemption_rate()
    )


def rate_cube(ledger: DataFrame) -> DataFrame:
    """Cube redemption rates by discount kind, distance band and weekday, labeling rolled-up dimensions ``all``."""
    distance = F.col("distance")
    distance_band = F.when(
        distance.isin(*DISTANCE_BANDS), distance.try_cast("int").cast("string")
    ).otherwise("unknown")
    dimensions = {
        "discount_kind": F.when(
            is_threshold_offer(F.col("discount_rate")), "threshold"
        ).otherwise("other"),
        "distance_band": distance_band,
        "recv_dow": F.dayofweek("received_on").cast("string"),
    }
    enriched = (
        receipts(ledger)
        .withColumn("distance", parse_number(distance))
        .withColumns(dimensions)
    )
    cube = (
        enriched.groupBy(*dimensions)
        .agg(*redemption_count_aggs())
        .cube(*dimensions)
        .agg(*redemption_sum_aggs())
    )
    labels = [F.coalesce(name, F.lit("all")).alias(name) for name in dimensions]
    return cube.select(*labels, "receipts", "redeemed", redemption_rate())


def delay_distribution(ledger: DataFrame) -> DataFrame:
    """Compute the distribution of days from receipt to use, as counts, shares and cumulative shares."""
    coupon_uses = filter_not_null(
        receipts(filter_not_null(ledger, "date_used")), "delay_days"
    )
    counts = coupon_uses.groupBy("delay_days").agg(F.count("*").alias("uses"))
    return with_running_totals(
        counts, [F.asc("delay_days")], {"reached": F.col("uses")}
    ).select(
        "delay_days",
        "uses",
        (F.col("uses") / F.col("reached_total")).alias("use_share"),
        (F.col("reached") / F.col("reached_total")).alias("cumulative_share"),
        within_window(F.col("delay_days")).alias("in_label_window"),
    )


def cohort_curves(ledger: DataFrame) -> DataFrame:
    """Compute cumulative redemptions per weekly receipt cohort for each day of the redemption window."""
    curve = F.array(
        *(
            F.count_if(F.col("delay_days").between(0, day))
            for day in range(REDEMPTION_WINDOW_DAYS + 1)
        )
    )
    redeemed_share = (F.col("redeemed_so_far") / F.col("receipts")).alias(
        "redeemed_share"
    )
    return (
        receipts(ledger)
        .groupBy(week_start(F.col("received_on")).alias("week_start"))
        .agg(F.count("*").alias("receipts"), curve.alias("curve"))
        .select("*", F.posexplode("curve").alias("days_since", "redeemed_so_far"))
        .select(
            "week_start", "days_since", "receipts", "redeemed_so_far", redeemed_share
        )
    )


def open_coupons(ledger: DataFrame) -> DataFrame:
    """Count outstanding coupons per merchant and day, omitting days with none.

    A coupon is open from its receipt through its redemption or the end of the window. Instead of being exploded
    to one row per day, each receipt emits an open and a close event. A running sum of the daily net changes
    gives the open balance, which is forward-filled until the next change.
    """
    received_on = F.col("received_on")
    is_redeemed = F.col("redeemed")
    closed_on = F.date_add(
        received_on,
        F.when(is_redeemed, F.col("delay_days")).otherwise(REDEMPTION_WINDOW_DAYS),
    )
    zero, one = F.lit(0), F.lit(1)
    events = F.stack(
        F.lit(2),
        received_on,
        one,
        zero,
        zero,
        closed_on,
        zero,
        one,
        is_redeemed.cast("int"),
    )
    daily_changes = (
        receipts(filter_not_null(ledger, "merchant_id"))
        .select("merchant_id", events.alias("day", "opened", "closed", "redeemed"))
        .groupBy("merchant_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "redeemed")))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("day")
    balances = daily_changes.withColumns(
        {
            "overnight": F.sum(F.col("opened") - F.col("closed")).over(merchant_window),
            "next_day": F.lead("day").over(merchant_window),
        }
    )
    fill_end_date = F.when(F.col("overnight") > 0, F.date_sub("next_day", 1)).otherwise(
        F.col("day")
    )

    def get_same_day_count(count_col: str) -> Column:
        return F.when(F.col("open_day") == F.col("day"), F.col(count_col)).otherwise(0)

    return balances.withColumn(
        "open_day", F.explode(F.sequence("day", fill_end_date))
    ).select(
        "merchant_id",
        "open_day",
        (F.col("overnight") + get_same_day_count("closed")).alias("open_coupons"),
        get_same_day_count("opened").alias("received_today"),
        get_same_day_count("redeemed").alias("redeemed_today"),
    )


def distance_auc(ledger: DataFrame) -> DataFrame:
    """Compute the AUC of merchant proximity as a predictor of redemption, for each coupon with both outcomes."""
    parsed = receipts(ledger).withColumn(
        "distance", with_pushdown_barrier(parse_number(F.col("distance")))
    )
    counts = score_counts(
        filter_not_null(parsed, "distance"),
        -F.col("distance"),
        F.col("redeemed"),
        ["coupon_id"],
    )
    return filter_not_null(exact_auc(counts, ["coupon_id"]), "auc")
