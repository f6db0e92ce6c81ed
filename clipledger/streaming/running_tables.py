"""Aggregate tables maintained incrementally from a stream.

Spark holds the running totals as state and emits only the keys updated by each batch, so only those are
written. The aggregation logic is shared with the batch jobs, which keeps their results consistent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipledger.functions.samples import positive_ratio
from clipledger.jobs.online_reports import write_usage_report
from clipledger.operators import corrections, merchants, timing, usage
from clipledger.operators.skew import deduplicate_stream
from clipledger.sinks.stored import KeyedTable, TableStore
from clipledger.sources.schemas import RECEIPT_KEY, RECEIPT_STATE, text_schema
from clipledger.streaming.writers import commit_batches


class RunningTable(ABC):
    """Base class for upserting a streaming aggregation into a table with the given ``schema`` and ``key``."""

    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Return the aggregation that defines the table over all input rows."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume updating the table from ``stream_df``."""
        return commit_batches(
            self.aggregate(stream_df), self.folder, self._apply, every
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._table(TableStore(self.spark, self.folder)).read()

    def _apply(self, store: TableStore, updates_df: DataFrame) -> None:
        self._table(store).upsert(updates_df)

    def _table(self, store: TableStore, name: str = "rows") -> KeyedTable:
        return KeyedTable(store, name, self.schema, self.key)


class UsageCounts(RunningTable):
    """Usage counts per online coupon, with a top-ten report that is refreshed after each batch is committed."""

    schema = "coupon_id string, used_count bigint"
    key = ("coupon_id",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        return usage.usage_counts(df)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return commit_batches(
            self.aggregate(stream_df), self.folder, self._apply, every, self._publish
        )

    def _apply(self, store: TableStore, updates_df: DataFrame) -> None:
        """Upsert the counts and refresh the top ten.

        Counts never decrease, so only the previous top ten and the updated coupons need to be ranked.
        """
        top_coupons_table = self._table(store, "leaders")
        candidates_df = (
            self._table(store).upsert(updates_df).unionByName(top_coupons_table.read())
        )
        counts_df = candidates_df.groupBy("coupon_id").agg(
            F.max("used_count").alias("used_count")
        )
        top_coupons_table.replace(usage.get_top_coupons(counts_df).drop("place"))

    def _publish(self, store: TableStore) -> None:
        write_usage_report(self._table(store, "leaders").read(), self.folder)


class MerchantConsumption(RunningTable):
    """Sample counts and the positive ratio per online merchant."""

    schema = f"{merchants.CONSUMPTION_SCHEMA}, pos_ratio double"
    key = ("merchant_id",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        return merchants.count_merchant_samples(df).withColumn(
            "pos_ratio", positive_ratio()
        )


class CouponTimeShares(RunningTable):
    """Early, mid and late usage proportions per in-store coupon."""

    schema = "coupon_id string, p_early double, p_mid double, p_late double, total_used bigint"
    key = ("coupon_id",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        return timing.coupon_time_counts(df).select(
            "coupon_id", *timing.use_share_columns(), "total_used"
        )


class WeeklyActivity(RunningTable):
    """Receipts and purchases per in-store merchant and week. Late-arriving rows update their event-time week."""

    schema = "merchant_id string, week_start date, receipts bigint, coupon_purchases bigint, plain_purchases bigint"
    key = ("merchant_id", "week_start")

    def aggregate(self, df: DataFrame) -> DataFrame:
        return merchants.weekly_activity(df)


class ReceiptStates(RunningTable):
    """The latest reported state and the number of distinct reports per receipt."""

    schema = f"{text_schema(*RECEIPT_KEY)}, update_id bigint, {text_schema(*RECEIPT_STATE)}, reports bigint"
    key = RECEIPT_KEY

    def aggregate(self, df: DataFrame) -> DataFrame:
        reports_df = deduplicate_stream(
            df.filter(corrections.has_receipt_key()), "update_id"
        )
        return corrections.get_latest_reports(reports_df).drop("reported_at")
