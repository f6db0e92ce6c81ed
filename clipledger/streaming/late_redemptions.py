"""Detect receipts that are unused in the ledger but redeemed according to a late report.

Either side of a match can arrive first, with unbounded delay, so both must be retained indefinitely. A stream-stream
join would hold every unused receipt in executor state, with all bookings of a receipt in one state partition. Instead,
rows are counted and stored in Parquet tables partitioned by receipt date, and a batch reads only the dates it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipledger.operators.corrections import has_receipt_key
from clipledger.operators.events import receipts
from clipledger.operators.skew import count_copies, skew_aware_join, repeat_rows
from clipledger.session import materialize, run_concurrently
from clipledger.sinks.stored import PartitionedTable, TableStore
from clipledger.sources.schemas import RECEIPT_KEY, text_schema
from clipledger.streaming import writers

MATCH_COLUMNS = ("update_id", *RECEIPT_KEY, "date_used", "delay_days")
MATCH_SCHEMA = (
    f"update_id bigint, {text_schema(*RECEIPT_KEY, 'date_used')}, delay_days int"
)
BOOKING_SCHEMA = f"{text_schema(*RECEIPT_KEY)}, copies bigint"


def get_match_candidates(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the union of redemption reports and unused bookings. Bookings have a null ``update_id``."""
    bookings_df = receipts(
        ledger_df.filter(has_receipt_key() & F.col("date_used").isNull())
    ).select(*RECEIPT_KEY)
    reports_df = (
        receipts(updates_df.filter(has_receipt_key()))
        .filter("redeemed")
        .select(*MATCH_COLUMNS)
    )
    return reports_df.unionByName(bookings_df, allowMissingColumns=True)


def find_new_matches(
    new_reports_df: DataFrame,
    old_reports_df: DataFrame,
    new_bookings_df: DataFrame,
    old_bookings_df: DataFrame,
) -> DataFrame:
    """Return the incremental matches: new reports joined to all bookings, and old reports joined to new bookings.

    Expects materialized new rows, distinct reports, and bookings with a ``copies`` count. The old tables are only
    filtered by the new rows.
    """
    join_keys = list(RECEIPT_KEY)
    reported_bookings_df = skew_aware_join(
        old_bookings_df.unionByName(new_bookings_df),
        new_reports_df.select(*join_keys).distinct(),
        join_keys,
        "inner",
    )
    booking_counts_df = materialize(
        reported_bookings_df.groupBy(*join_keys).agg(F.sum("copies").alias("copies"))
    )
    matches_df = skew_aware_join(
        new_reports_df, booking_counts_df, join_keys, "inner"
    ).unionByName(skew_aware_join(old_reports_df, new_bookings_df, join_keys, "inner"))
    return repeat_rows(matches_df).select(*MATCH_COLUMNS)


class LateRedemptions:
    """Maintains a table with one row per pair of redemption report and unused booking for the same receipt."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, ledger_df: DataFrame, updates_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume matching a stream of in-store rows with a stream of late reports."""
        return writers.commit_batches(
            get_match_candidates(ledger_df, updates_df),
            self.folder,
            _match_batch,
            every,
        )

    def read(self) -> DataFrame:
        """Return the matches found so far."""
        return _get_matches_table(TableStore(self.spark, self.folder)).read()


def _get_matches_table(store: TableStore) -> PartitionedTable:
    return PartitionedTable(
        store, "matches", MATCH_SCHEMA, F.substring("date_received", 1, len("yyyyMM"))
    )


def _match_batch(store: TableStore, batch: DataFrame) -> None:
    reports_table = PartitionedTable(
        store, "reports", MATCH_SCHEMA, F.col("date_received")
    )
    bookings_table = PartitionedTable(
        store, "bookings", BOOKING_SCHEMA, F.col("date_received")
    )
    incoming_df = materialize(count_copies(batch))
    is_report = F.col("update_id").isNotNull()
    new_bookings_df = incoming_df.filter(~is_report).select(*RECEIPT_KEY, "copies")
    old_reports_df = reports_table.read(reports_table.partitions_of(incoming_df))
    new_reports_df = materialize(
        incoming_df.filter(is_report)
        .select(*MATCH_COLUMNS)
        .join(old_reports_df, "update_id", "left_anti")
    )
    old_bookings_df = bookings_table.read(bookings_table.partitions_of(new_reports_df))
    run_concurrently(
        store.spark,
        lambda: _get_matches_table(store).append(
            find_new_matches(
                new_reports_df, old_reports_df, new_bookings_df, old_bookings_df
            )
        ),
        lambda: reports_table.append(new_reports_df),
        lambda: bookings_table.append(new_bookings_df),
    )
