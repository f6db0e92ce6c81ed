"""Negative, normal and positive sample counts per merchant, with derived rankings and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.days import month_of, week_start
from clipledger.functions.discounts import with_discount_terms
from clipledger.functions.parsing import with_pushdown_barrier, parse_day, parse_number
from clipledger.functions.samples import (
    SAMPLE_CLASSES,
    positive_ratio,
    sample_count_aggs,
    sample_sum_aggs,
    sample_total,
)
from clipledger.operators.events import filter_not_null, get_purchases
from clipledger.operators.ordering import REPORT_LENGTH, top_rows, with_row_numbers
from clipledger.session import materialize

CONSUMPTION_SCHEMA = "merchant_id int, negative bigint, normal bigint, positive bigint"
TREND_DAYS = 7


def count_merchant_samples(online: DataFrame) -> DataFrame:
    """Count samples per merchant from a batch or a stream. Merchants with only views get zero for every class."""
    return (
        filter_not_null(online, "merchant_id")
        .groupBy("merchant_id")
        .agg(*sample_count_aggs())
    )


def count_samples_and_usage(online: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sample counts per merchant and ``used_count`` per coupon from a single scan of the input."""
    used_coupon = F.when(F.col("date_used").isNotNull(), F.col("coupon_id")).alias(
        "coupon_id"
    )
    counts = materialize(
        online.groupBy("merchant_id", used_coupon).agg(*sample_count_aggs())
    )
    return (
        filter_not_null(counts, "merchant_id")
        .groupBy("merchant_id")
        .agg(*sample_sum_aggs()),
        filter_not_null(counts, "coupon_id")
        .groupBy("coupon_id")
        .agg(F.sum("positive").alias("used_count")),
    )


def positive_ratios(counts: DataFrame) -> DataFrame:
    """Convert sample counts to ``pos_ratio``, ``pos_cnt`` and ``total_cnt``, dropping rows with no samples."""
    ratio_exprs = {
        "pos_ratio": positive_ratio(),
        "pos_cnt": F.col("positive"),
        "total_cnt": sample_total(),
    }
    return (
        counts.filter(sample_total() > 0).withColumns(ratio_exprs).drop(*SAMPLE_CLASSES)
    )


def ratio_sort_order() -> list[Column]:
    """Return the sort order for ratio reports: highest ratio, then highest positive count, then merchant ID."""
    return [F.desc("pos_ratio"), F.desc("pos_cnt"), F.asc("merchant_id")]


def top_merchants_by_ratio(counts: DataFrame, limit: int = REPORT_LENGTH) -> DataFrame:
    """Return the top ``limit`` merchants in descending order of positive ratio."""
    return positive_ratios(counts).orderBy(*ratio_sort_order()).limit(limit)


def rank_merchants_by_ratio(counts: DataFrame) -> DataFrame:
    """Rank all merchants that have samples by positive ratio, adding the rank as ``place``."""
    return with_row_numbers(positive_ratios(counts), ratio_sort_order())


def top_merchants_per_month(online: DataFrame, limit: int = REPORT_LENGTH) -> DataFrame:
    """Return each month's top merchants by positive ratio, using the purchase date or, if null, the receipt date."""
    event_date = with_pushdown_barrier(
        parse_day(F.coalesce("date_used", "date_received"))
    )
    events = filter_not_null(
        filter_not_null(online, "merchant_id").withColumn("day", event_date), "day"
    )
    counts = events.groupBy(
        month_of(F.col("day")).alias("ledger_month"), "merchant_id"
    ).agg(*sample_count_aggs())
    top_merchants = top_rows(
        positive_ratios(counts), ratio_sort_order(), limit, per="ledger_month"
    )
    return top_merchants.select(
        "ledger_month", "place", "merchant_id", "pos_ratio", "pos_cnt", "total_cnt"
    )


def monthly_consumption(ledger: DataFrame) -> DataFrame:
    """Count in-store samples by merchant and month, with subtotals. Invalid dates are treated as null.

    Subtotals are rolled up from the merchant-month counts, so the ledger itself is aggregated only once.
    """
    samples = (
        filter_not_null(ledger, "merchant_id")
        .withColumn("date_used", with_pushdown_barrier(parse_day(F.col("date_used"))))
        .filter(F.col("coupon_id").isNotNull() | F.col("date_used").isNotNull())
        .withColumn(
            "day",
            with_pushdown_barrier(
                F.coalesce("date_used", parse_day(F.col("date_received")))
            ),
        )
    )
    month = month_of(F.col("day")).alias("ledger_month")
    monthly_counts = (
        filter_not_null(samples, "day")
        .groupBy("merchant_id", month)
        .agg(*sample_count_aggs())
    )
    rollup_level = F.lit(["merchant_month", "merchant", "month", "all"])[
        F.grouping_id().cast("int")
    ]
    return (
        monthly_counts.cube("merchant_id", "ledger_month")
        .agg(rollup_level.alias("rollup_level"), *sample_sum_aggs())
        .select(
            "rollup_level",
            "merchant_id",
            "ledger_month",
            *SAMPLE_CLASSES,
            positive_ratio().alias("pos_ratio"),
        )
    )


def daily_trend(ledger: DataFrame) -> DataFrame:
    """Count in-store purchases per merchant and day, with rolling sums over the trailing seven calendar days.

    The window runs over daily totals, so even the largest merchant's partition has only one row per day.
    """
    daily_counts = (
        get_purchases(filter_not_null(ledger, "merchant_id"))
        .groupBy("merchant_id", F.col("used_on").alias("purchase_day"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_if("with_coupon").alias("coupon_purchases"),
        )
    )
    rolling_window = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("purchase_day"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    rolling_sums = {
        f"{name}_7d": F.sum(name).over(rolling_window)
        for name in ("purchases", "coupon_purchases")
    }
    return daily_counts.withColumns(rolling_sums).withColumn(
        "coupon_share_7d", F.col("coupon_purchases_7d") / F.col("purchases_7d")
    )


def discount_cost(ledger: DataFrame) -> DataFrame:
    """Sum the discount amount and minimum spend of used coupons per in-store merchant and month of use.

    Threshold offers specify both amounts. Rate offers specify only the share paid, and the rest cannot be priced.
    """
    coupon_uses = with_discount_terms(
        get_purchases(filter_not_null(ledger, "merchant_id", "coupon_id"))
    )
    min_spend = F.col("manjian_threshold")
    reduction = F.col("manjian_reduction")
    share_paid = F.col("share_paid")
    is_priced = (min_spend > 0) & reduction.isNotNull()
    return (
        coupon_uses.withColumn("share_paid", parse_number(F.col("discount_rate")))
        .groupBy("merchant_id", month_of(F.col("used_on")).alias("use_month"))
        .agg(
            F.count_if(is_priced).alias("threshold_uses"),
            F.sum(F.when(is_priced, reduction).otherwise(0.0)).alias("total_reduction"),
            F.sum(F.when(is_priced, min_spend).otherwise(0.0)).alias("minimum_spend"),
            F.count(share_paid).alias("rate_uses"),
            F.avg(share_paid).alias("mean_share_paid"),
            (F.count("*") - F.count_if(is_priced) - F.count(share_paid)).alias(
                "unpriced_uses"
            ),
        )
    )


def weekly_activity(ledger: DataFrame) -> DataFrame:
    """Count receipts and purchases per merchant and week, from a batch or a stream.

    A row's receipt and purchase are separate events, each counted in the week of its own date.
    """
    has_coupon = F.col("coupon_id").isNotNull()
    is_receipt = F.col("position") == 0
    event_dates = F.array(
        F.when(has_coupon, parse_day(F.col("date_received"))),
        parse_day(F.col("date_used")),
    )
    events = filter_not_null(ledger, "merchant_id").select(
        "*", F.posexplode(event_dates).alias("position", "day")
    )
    return (
        filter_not_null(events, "day")
        .groupBy("merchant_id", week_start(F.col("day")).alias("week_start"))
        .agg(
            F.count_if(is_receipt).alias("receipts"),
            F.count_if(~is_receipt & has_coupon).alias("coupon_purchases"),
            F.count_if(~is_receipt & ~has_coupon).alias("plain_purchases"),
        )
    )
