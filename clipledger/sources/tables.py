"""Readers for the tables in a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.files import join_path, exists
from clipledger.sources.online import parse_online_lines
from clipledger.sources.schemas import (
    LEDGER_SCHEMA,
    LINES_SCHEMA,
    ONLINE_SCHEMA,
    UNLABELLED_SCHEMA,
    UPDATES_SCHEMA,
)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{table_name}.parquet")


def offline_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offline (in-store) ledger with all columns as strings."""
    return _read_table(spark, data_dir, "offline_ledger", LEDGER_SCHEMA)


def offline_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled offline receipts to be scored, which have no ``date_used`` column."""
    return _read_table(spark, data_dir, "offline_unlabelled", UNLABELLED_SCHEMA)


def offline_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving updates, each containing the full new state of one receipt."""
    return _read_table(spark, data_dir, "offline_updates", UPDATES_SCHEMA)


def offline_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw offline CSV content, one row per line."""
    return _read_table(spark, data_dir, "offline_lines", LINES_SCHEMA)


def online_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw online file content, one row per line."""
    return _read_table(spark, data_dir, "online_lines", LINES_SCHEMA)


def online_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``online_ledger`` table, falling back to parsing ``online_lines`` if it does not exist.

    Raises ``ValueError`` if both tables exist, because there is no way to tell which is current.
    """
    if not exists(spark, get_table_path(data_dir, "online_ledger")):
        return parse_online_lines(online_lines(spark, data_dir))
    if exists(spark, get_table_path(data_dir, "online_lines")):
        raise ValueError(
            f"{data_dir} holds both online_ledger and online_lines; keep only the current one there"
        )
    return _read_table(spark, data_dir, "online_ledger", ONLINE_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(data_dir, table_name))
