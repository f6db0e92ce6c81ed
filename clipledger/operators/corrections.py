"""Deduplicate late-arriving receipt reports, upsert them into the ledger and measure their impact.

Each report contains a receipt key and the receipt's full new state. Conflicts are resolved by last-write-wins
on ``reported_at``, with ties broken by the highest ``update_id``, regardless of arrival order.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.days import MONTH_PARTS, in_month_part, month_of
from clipledger.functions.parsing import parse_day
from clipledger.operators.events import filter_not_null, receipts
from clipledger.operators.skew import bloom_filter_join
from clipledger.session import materialize
from clipledger.sources.schemas import RECEIPT_KEY, RECEIPT_STATE

REPORT_ORDER = ("reported_at", "update_id")
REPORT_FIELDS = (*REPORT_ORDER, *RECEIPT_STATE)


def has_receipt_key() -> Column:
    """Return a predicate that is true when all receipt key columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in RECEIPT_KEY))


def filter_to_receipt_date_range(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the receipt date range of the materialized ``other_df`` for data skipping before a join."""
    min_date, max_date = other_df.agg(
        F.min("date_received"), F.max("date_received")
    ).first()
    return df.filter(F.col("date_received").between(min_date, max_date))


def get_latest_reports(updates: DataFrame, *, keep_unnamed: bool = False) -> DataFrame:
    """Return the latest report per receipt, with the input row count in ``reports``. Supports batch and streaming.

    If ``keep_unnamed`` is set, the same pass also returns each distinct report with an incomplete receipt key.
    """
    if keep_unnamed:
        grouped = updates.groupBy(
            *RECEIPT_KEY, F.when(~has_receipt_key(), F.struct(*REPORT_FIELDS))
        )
    else:
        grouped = updates.filter(has_receipt_key()).groupBy(*RECEIPT_KEY)
    latest = grouped.agg(
        F.max(F.struct(*REPORT_FIELDS)).alias("winner"), F.count("*").alias("reports")
    )
    return latest.select(*RECEIPT_KEY, "winner.*", "reports")


def with_reports(bookings: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Left join ``latest_reports`` to ``bookings`` on the receipt key as a ``report`` struct, null if unmatched.

    Both inputs must be materialized. ``bookings`` are ledger rows with the ``REPORT_ORDER`` columns of the last
    report applied to them, if any.
    """
    return bloom_filter_join(
        bookings,
        latest_reports.select(*RECEIPT_KEY, F.struct(*REPORT_FIELDS).alias("report")),
        RECEIPT_KEY,
    )


def get_unapplied_reports(latest_reports: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the reports that would change the ledger, each with its ``bookings`` count (null if unmatched).

    ``latest_reports`` must be materialized, and ``bookings`` is the output of ``with_reports`` for those reports.
    """
    sort_key = F.struct(*REPORT_ORDER)
    matches = filter_to_receipt_date_range(bookings, latest_reports).select(
        "report.update_id", sort_key.alias("taken")
    )
    joined = _with_booking_counts(
        latest_reports,
        filter_not_null(matches, "update_id"),
        F.max("taken").alias("taken"),
    )
    return joined.filter(sort_key > _report_sort_key(F.col("taken"))).drop("taken")


def upsert_bookings(bookings: DataFrame, reports: DataFrame) -> DataFrame:
    """Update bookings that have a newer report and insert a booking for each unmatched report.

    ``bookings`` is the output of ``with_reports``; ``reports`` is the materialized output of ``get_unapplied_reports``.
    """
    report = F.col("report")
    is_newer = report.isNotNull() & (_report_sort_key(report) > F.struct(*REPORT_ORDER))
    update_exprs = {
        name: F.when(is_newer, report[name]).otherwise(F.col(name))
        for name in REPORT_FIELDS
    }
    updated = bookings.withColumns(update_exprs).drop("report")
    return updated.unionByName(
        reports.filter(F.col("bookings").isNull()).select(*updated.columns)
    )


def get_superseding_reports(
    latest_reports: DataFrame, applied_reports: DataFrame
) -> DataFrame:
    """Return reports newer than the one already applied to their receipt, if any, which is added as ``earlier``."""
    previous_reports = applied_reports.select(
        *RECEIPT_KEY, F.struct(*REPORT_ORDER, "date_used").alias("earlier")
    )
    is_newer = F.struct(*REPORT_ORDER) > _report_sort_key(F.col("earlier"))
    return latest_reports.join(previous_reports, list(RECEIPT_KEY), "left").filter(
        is_newer
    )


def compute_time_count_deltas(ledger: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute per-coupon deltas in early, mid and late month use counts from ``get_superseding_reports`` output.

    ``ledger`` is the original ledger with no reports applied. Only bookings that match a report are aggregated.
    """

    def use_indicator(date_used: Column, month_part: str) -> Column:
        return F.when(in_month_part(parse_day(date_used), month_part), 1).otherwise(0)

    # An unmatched report inserts one booking. If a report was applied earlier, all bookings have its date_used.
    booking_count = F.coalesce("bookings", F.lit(1))
    previous_report = F.col("earlier")

    def delta_agg(month_part: str) -> Column:
        original_uses = F.coalesce(month_part, F.lit(0))
        previous_uses = F.when(previous_report.isNull(), original_uses).otherwise(
            booking_count * use_indicator(previous_report["date_used"], month_part)
        )
        return F.sum(
            booking_count * use_indicator(F.col("date_used"), month_part)
            - previous_uses
        ).alias(f"{month_part}_uses")

    use_aggs = [
        F.sum(use_indicator(F.col("date_used"), month_part)).alias(month_part)
        for month_part in MONTH_PARTS
    ]
    joined = _with_booking_counts(
        reports, _match_ledger_rows(ledger, reports), *use_aggs
    )
    return joined.groupBy("coupon_id").agg(*map(delta_agg, MONTH_PARTS))


def count_label_changes(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the 15-day labels flipped and the receipts inserted by late-arriving reports, per receipt month."""
    reports = materialize(receipts(get_latest_reports(updates)))
    matches = _match_ledger_rows(receipts(ledger), reports)
    joined = _with_booking_counts(
        reports, matches, F.count_if("redeemed").alias("booked_redeemed")
    )
    booking_count = F.col("bookings")
    redeemed_count = F.col("booked_redeemed")
    is_redeemed = F.col("redeemed")
    return (
        joined.fillna(0, ["bookings", "booked_redeemed"])
        .groupBy(month_of(F.col("received_on")).alias("ledger_month"))
        .agg(
            F.sum(booking_count).alias("reported_bookings"),
            F.sum(
                F.when(is_redeemed, booking_count - redeemed_count).otherwise(0)
            ).alias("newly_redeemed"),
            F.sum(F.when(~is_redeemed, redeemed_count).otherwise(0)).alias(
                "no_longer_redeemed"
            ),
            F.count_if(booking_count == 0).alias("added_receipts"),
        )
    )


def _report_sort_key(report: Column) -> Column:
    """Build a report's sort key. Spark sorts null fields first, so a missing report is older than any other."""
    return F.struct(*(report[name].alias(name) for name in REPORT_ORDER))


def _match_ledger_rows(ledger: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join the ledger to ``reports`` (materialized, one per receipt), adding each report's ``update_id``."""
    candidates = (
        filter_to_receipt_date_range(ledger, reports)
        .filter(has_receipt_key())
        .drop("update_id")
    )
    return bloom_filter_join(
        candidates, reports.select(*RECEIPT_KEY, "update_id"), RECEIPT_KEY, "inner"
    )


def _with_booking_counts(
    reports: DataFrame, matches: DataFrame, *aggs: Column
) -> DataFrame:
    """Add each report's ``bookings`` count and ``aggs`` over ``matches``; these are null for unmatched reports."""
    booking_counts = matches.groupBy("update_id").agg(
        F.count("*").alias("bookings"), *aggs
    )
    return reports.join(booking_counts, "update_id", "left")
