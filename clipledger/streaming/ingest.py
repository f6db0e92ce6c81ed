"""Streaming ingestion of in-store ledger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipledger.operators.validation import convert_columns
from clipledger.sources.schemas import (
    DATE_COLUMNS,
    ID_COLUMNS,
    LEDGER_SCHEMA,
    text_schema,
)
from clipledger.streaming import writers

DATED_SCHEMA = f"{text_schema(*ID_COLUMNS, 'discount_rate', 'distance')}, date_received date, date_used date"
QUARANTINE_SCHEMA = f"{LEDGER_SCHEMA}, failed_columns array<string>"


class LedgerIngest:
    """Ingests rows into a ledger table with typed date columns and quarantines rows with invalid dates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._ledger = writers.BatchTable(spark, folder, "ledger", DATED_SCHEMA)
        self._quarantine = writers.BatchTable(
            spark, folder, "quarantine", QUARANTINE_SCHEMA
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream whose columns are all strings."""
        return writers.start(
            self.spark,
            stream_df.writeStream.foreachBatch(self._append),
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the valid rows ingested so far."""
        return self._ledger.read().drop("batch_id")

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined rows with their original values and ``failed_columns``."""
        return self._quarantine.read().drop("batch_id")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = convert_columns(batch_df.persist(), DATE_COLUMNS)
        try:
            self._ledger.write(valid_df, batch_id)
            self._quarantine.write(invalid_df, batch_id)
        finally:
            batch_df.unpersist()
