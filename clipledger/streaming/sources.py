"""Streaming file sources. ``batch_bytes`` limits the micro-batch size, so a backlog is processed incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from clipledger.sources.offline import STANDARD_POSITIONS, CsvRecords
from clipledger.sources.online import parse_online_lines
from clipledger.sources.schemas import LEDGER_SCHEMA, OFFLINE_COLUMNS, UPDATES_SCHEMA


def online_text(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream online ledger rows from plain or gzipped text files."""
    return parse_online_lines(
        _build_stream_reader(spark, batch_bytes)
        .text(inbox)
        .select(F.col("value").alias("line"))
    )


def offline_csv(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream in-store rows from CSV files, assuming the standard column order regardless of the header."""
    return CsvRecords.by_line(_build_stream_reader(spark, batch_bytes), inbox).ledger()


def receipts_csv(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream in-store rows from CSV files with an optional ``Date`` column. A reordered header fails the query."""
    records = CsvRecords.by_line(_build_stream_reader(spark, batch_bytes), inbox)
    return records.ledger(refuse=records.departs_from(STANDARD_POSITIONS))


def ledger_csv(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream in-store rows with outcomes from CSV files. A file without the full standard header fails the query."""
    records = CsvRecords.by_line(_build_stream_reader(spark, batch_bytes), inbox)
    return records.ledger(
        refuse=records.departs_from(STANDARD_POSITIONS, OFFLINE_COLUMNS)
    )


def offline_parquet(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream in-store rows from Parquet files with string columns. ``date_used`` is optional."""
    return _build_stream_reader(spark, batch_bytes).schema(LEDGER_SCHEMA).parquet(inbox)


def late_reports(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream late reports from Parquet files."""
    return (
        _build_stream_reader(spark, batch_bytes).schema(UPDATES_SCHEMA).parquet(inbox)
    )


def _build_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    return (
        spark.readStream
        if batch_bytes is None
        else spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    )
