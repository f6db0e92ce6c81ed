"""Stored tables that are updated incrementally from late-arriving reports.

Updates are idempotent: each row tracks the last report applied to it, so duplicate and stale reports are ignored.
Each batch of reports is committed atomically, so an interrupted batch leaves the tables unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.functions.parsing import parse_day
from clipledger.operators import corrections
from clipledger.operators.timing import USE_COUNT_COLUMNS, coupon_time_counts
from clipledger.session import materialize, run_concurrently
from clipledger.sinks.stored import KeyedTable, PartitionedTable, TableStore
from clipledger.sources.schemas import OFFLINE_COLUMNS, RECEIPT_KEY, UPDATES_SCHEMA

TIME_COUNTS_SCHEMA = "coupon_id string, early_uses bigint, mid_uses bigint, late_uses bigint, total_used bigint"


class StoredLedger:
    """The in-store ledger, partitioned by receipt date so that reports rewrite only the partitions they change.

    Rows with no receipt key, such as purchases without a coupon, go to a separate partition that is never rewritten.
    Reports with no receipt key are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)
        self._rows = PartitionedTable(
            self._store, "ledger", UPDATES_SCHEMA, _receipt_day()
        )
        self.quarantine = KeyedTable(
            self._store, "quarantine", UPDATES_SCHEMA, ["update_id"]
        )

    def create(self, ledger_df: DataFrame) -> None:
        """Initialize the table from ``ledger_df`` if it does not already exist."""
        if self._store.is_new:
            null_columns = {
                "update_id": F.lit(None).cast("long"),
                "reported_at": F.lit(None).cast("timestamp_ntz"),
            }
            with self._store.transaction():
                self._rows.replace_partitions(
                    ledger_df.select(*OFFLINE_COLUMNS).withColumns(null_columns)
                )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert a batch of late reports."""
        latest_df = materialize(
            corrections.get_latest_reports(updates_df, keep_unnamed=True).drop(
                "reports"
            )
        )
        valid_df = latest_df.filter(corrections.has_receipt_key())
        bad_df = latest_df.filter(~corrections.has_receipt_key()).hint("rebalance")
        with self._store.transaction():
            run_concurrently(
                self._store.spark,
                lambda: self._revise(valid_df),
                lambda: self.quarantine.upsert(bad_df),
            )

    def read(self) -> DataFrame:
        """Return the current ledger, with the ``update_id`` of the last report applied to each row, if any."""
        return self._rows.read().select(*OFFLINE_COLUMNS, "update_id")

    def _revise(self, latest_df: DataFrame) -> None:
        """Find and upsert unapplied reports, reusing the lookup join if every candidate partition changes."""
        candidate_partitions = self._rows.partitions_of(latest_df)
        joined_df = corrections.with_reports(
            self._rows.read(candidate_partitions), latest_df
        )
        unapplied_df = materialize(
            corrections.get_unapplied_reports(latest_df, joined_df)
        )
        if changed_partitions := self._rows.partitions_of(unapplied_df):
            if changed_partitions != candidate_partitions:
                joined_df = corrections.with_reports(
                    self._rows.read(changed_partitions), unapplied_df
                )
            self._rows.replace_partitions(
                corrections.upsert_bookings(joined_df, unapplied_df)
            )


class StoredTimeCounts:
    """Early-, mid- and late-month usage counts per coupon, updated from late reports without a full recompute."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)
        self._counts = KeyedTable(
            self._store, "counts", TIME_COUNTS_SCHEMA, ["coupon_id"]
        )
        self._applied = KeyedTable(
            self._store, "applied_reports", UPDATES_SCHEMA, RECEIPT_KEY
        )

    def create(self, ledger_df: DataFrame) -> None:
        """Initialize the counts from ``ledger_df`` if the table does not already exist."""
        if self._store.is_new:
            with self._store.transaction():
                self._counts.replace(coupon_time_counts(ledger_df))

    def apply(self, ledger_df: DataFrame, updates_df: DataFrame) -> None:
        """Merge a batch of late reports. ``ledger_df`` must be the ledger used to initialize the counts.

        Only coupons in the reports are written. A coupon is deleted when its total usage drops to zero.
        """
        latest_df = materialize(corrections.get_latest_reports(updates_df))
        reports_df = materialize(
            corrections.get_superseding_reports(
                latest_df, self._applied.read(latest_df)
            )
        )
        totals_df = self._counts.plus(
            corrections.compute_time_count_deltas(ledger_df, reports_df),
            USE_COUNT_COLUMNS,
        )
        totals_df = totals_df.withColumn(
            "total_used", sum(map(F.col, USE_COUNT_COLUMNS))
        )
        with self._store.transaction():
            self._counts.upsert(totals_df, delete_where=F.col("total_used") == 0)
            self._applied.upsert(
                reports_df.select(*RECEIPT_KEY, *corrections.REPORT_FIELDS)
            )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()


def _receipt_day() -> Column:
    day = F.nvl2(parse_day(F.col("date_received")), "date_received", F.lit("undated"))
    return F.when(corrections.has_receipt_key(), day).otherwise("unkeyed")
