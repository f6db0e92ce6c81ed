"""Load ledger files into Parquet tables and export them. Rejected records are quarantined, never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.files import join_path
from clipledger.jobs.result import JobResult
from clipledger.operators.validation import build_typed_ledger
from clipledger.session import run_concurrently
from clipledger.sinks.outputs import write_offline_csv, write_partition, write_table
from clipledger.sources.offline import read_offline_csv
from clipledger.sources.online import (
    parse_online_lines,
    read_online_lines,
    filter_short_lines,
)
from clipledger.sources.tables import get_table_path

TYPED_TABLE = "typed_ledger"


def load_online(
    spark: SparkSession, online_paths: str | list[str], output_dir: str
) -> JobResult:
    """Parse raw online files into a table once, and quarantine short lines with their source file name."""
    raw_df = read_online_lines(spark, online_paths)
    return _write_with_quarantine(
        parse_online_lines(raw_df),
        filter_short_lines(raw_df),
        output_dir,
        "online_ledger",
    )


def load_offline(
    spark: SparkSession,
    ledger_paths: str | list[str],
    output_dir: str,
    *,
    table: str = "offline_ledger",
    multiline: bool = False,
) -> JobResult:
    """Load in-store CSV files into a ledger table of string columns, without rejecting or failing on any line."""
    output = write_table(
        read_offline_csv(spark, ledger_paths, multiline=multiline),
        get_table_path(output_dir, table),
    )
    return JobResult(output.records, {table: output})


def export_offline(ledger_df: DataFrame, output_dir: str) -> JobResult:
    """Write the in-store ledger as gzip CSV and return the rows read back from those files.

    All values round-trip except the literal string ``null``, which is indistinguishable from the null marker.
    """
    output = write_offline_csv(ledger_df, join_path(output_dir, "offline_csv"))
    return JobResult(
        read_offline_csv(ledger_df.sparkSession, output.path, multiline=True),
        {"offline_csv": output},
    )


def store_typed_ledger(ledger_df: DataFrame, output_dir: str) -> JobResult:
    """Write the in-store ledger with typed columns, partitioned by month, and quarantine malformed rows."""
    return _write_with_quarantine(
        *build_typed_ledger(ledger_df),
        output_dir,
        TYPED_TABLE,
        partition_by="ledger_month",
    )


def replace_typed_month(ledger_df: DataFrame, output_dir: str, month: str) -> JobResult:
    """Overwrite only the ``month`` partition of the typed ledger with that month's valid rows from ``ledger_df``."""
    valid_df, _ = build_typed_ledger(ledger_df)
    month_df = valid_df.filter(F.col("ledger_month") == month)
    output = write_partition(
        month_df, get_table_path(output_dir, TYPED_TABLE), "ledger_month", month
    )
    return JobResult(output.records, {TYPED_TABLE: output})


def _write_with_quarantine(
    valid_df: DataFrame,
    rejected_df: DataFrame,
    output_dir: str,
    table_name: str,
    partition_by: str | None = None,
) -> JobResult:
    table_output, quarantine_output = run_concurrently(
        valid_df.sparkSession,
        lambda: write_table(
            valid_df, get_table_path(output_dir, table_name), partition_by=partition_by
        ),
        lambda: write_table(
            rejected_df, get_table_path(output_dir, f"{table_name}_quarantine")
        ),
    )
    return JobResult(
        table_output.records,
        {table_name: table_output, "quarantine": quarantine_output},
    )
