"""Exactly-once streaming writers that append to a table or commit to a table store.

``every`` is the trigger interval, such as ``"5 minutes"``. If it is set, the query keeps running. Otherwise the
query processes all available data and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clipledger.files import join_path, exists
from clipledger.session import default_settings
from clipledger.sinks.outputs import write_partition
from clipledger.sinks.stored import TableStore

# State is never evicted, so keep it on disk rather than on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_append_stream(
    stream_df: DataFrame, folder: str, table: str, every: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table in ``folder``. Spark's file sink logs which files each batch added."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", join_path(folder, table)
    )
    return start(stream_df.sparkSession, writer, folder, every)


def read_appended_rows(
    spark: SparkSession, folder: str, table: str, schema: str
) -> DataFrame:
    """Read the rows a stream has appended to a table in ``folder``. The result is empty before the first batch."""
    path = join_path(folder, table)
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


class BatchTable:
    """An idempotent ``foreachBatch`` sink. Each batch has its own partition, which is overwritten on replay."""

    def __init__(self, spark: SparkSession, folder: str, table: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._schema = f"{schema}, batch_id bigint"

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return the stored rows."""
        return write_partition(
            batch_df, join_path(self._folder, self._table), "batch_id", str(batch_id)
        ).records

    def read(self) -> DataFrame:
        """Return all rows written so far, with their ``batch_id``."""
        return read_appended_rows(self._spark, self._folder, self._table, self._schema)


def commit_batches(
    stream_df: DataFrame,
    folder: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    every: str | None,
    on_commit: Callable[[TableStore], None] | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` on the store in ``folder`` once per batch, in a transaction versioned by the batch id.

    ``on_commit`` is called after each commit, and again if that batch is replayed.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        _make_batch_committer(stream_df.sparkSession, folder, apply_batch, on_commit)
    )
    return start(stream_df.sparkSession, writer, folder, every)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query from the checkpoint in ``folder``. The query copies the session config at startup."""
    writer = writer.option("checkpointLocation", join_path(folder, "checkpoint"))
    with default_settings(spark, STATE_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def _make_batch_committer(
    spark: SparkSession,
    folder: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    on_commit: Callable[[TableStore], None] | None,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that idempotently commits each batch to the store in ``folder``."""
    store = TableStore(spark, folder)

    def commit(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.version + 1:
            with store.transaction():
                apply_batch(store, batch_df)
        elif batch_id == store.version:
            # This batch is already committed, but Spark saves streaming state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise ValueError(
                f"the checkpoint in {folder} is at batch {batch_id}, but its tables at {store.version}"
            )
        if on_commit:
            on_commit(store)

    return commit
