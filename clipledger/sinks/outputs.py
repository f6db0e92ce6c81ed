"""Writers for batch job outputs. Every write overwrites the existing output.

Outputs that grow with the ledger are directories of part files, written in parallel. For sorted data,
file name order preserves the sort order. Only fixed-length reports are written as single files.
"""

import re
import uuid
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger import files
from clipledger.session import default_settings
from clipledger.sources.offline import MULTILINE_OPTIONS
from clipledger.sources.schemas import HEADER_NAMES, NULL_MARKER, OFFLINE_COLUMNS

OPEN_FILES_PER_TASK = 64

# Limit file size because gzip and multiline CSV files are not splittable: each is read by a single task.
ROWS_PER_LEDGER_FILE = 500_000


@dataclass(frozen=True)
class WriteResult:
    """The output ``path`` of a write and the ``records`` read back from it."""

    path: str
    records: DataFrame


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let partitioned writes keep one file open per partition instead of sorting each task's rows.

    A task falls back to sorting its remaining rows once it reaches ``OPEN_FILES_PER_TASK`` partitions.
    """
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK}
    )


def write_lines(lines_df: DataFrame, folder: str) -> WriteResult:
    """Write a single-column DataFrame as text part files."""
    lines_df.write.mode("overwrite").text(folder)
    return WriteResult(folder, lines_df.sparkSession.read.text(folder))


def write_report(lines_df: DataFrame, path: str, max_lines: int) -> WriteResult:
    """Atomically write the first ``max_lines`` rows of a sorted single-column DataFrame to one UTF-8 file."""
    spark = lines_df.sparkSession
    files.write_text_atomic(
        spark, path, "".join(f"{line}\n" for (line,) in lines_df.take(max_lines))
    )
    return WriteResult(path, spark.read.text(path))


def write_csv(
    rows: DataFrame,
    folder: str,
    *,
    null_marker: str = "",
    compression: str = "none",
    rows_per_file: int | None = None,
) -> WriteResult:
    """Write CSV part files, each with a header of capitalised column names.

    Values are quoted where needed and never trimmed, and empty strings remain distinct from nulls.
    """
    renamed_df = rows.toDF(
        *(HEADER_NAMES.get(column, column.capitalize()) for column in rows.columns)
    )
    writer = (
        renamed_df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else renamed_df.write
    )
    writer.mode("overwrite").csv(
        folder,
        header=True,
        nullValue=null_marker,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression=compression,
    )
    # Unquoted empty cells are always read as null. Avoid an empty nullValue, which would also null out quoted ones.
    options = MULTILINE_OPTIONS | {
        "header": "true",
        "nullValue": null_marker or uuid.uuid4().hex,
    }
    return WriteResult(
        folder,
        rows.sparkSession.read.schema(renamed_df.schema).options(**options).csv(folder),
    )


def write_offline_csv(
    ledger_df: DataFrame, folder: str, *, compression: str = "gzip"
) -> WriteResult:
    """Write offline rows in the CSV exchange format, omitting ``Date`` if there is no ``date_used`` column."""
    df = ledger_df.select(
        *(column for column in OFFLINE_COLUMNS if column in ledger_df.columns)
    )
    return write_csv(
        df,
        folder,
        null_marker=NULL_MARKER,
        compression=compression,
        rows_per_file=ROWS_PER_LEDGER_FILE,
    )


def write_table(
    rows: DataFrame, folder: str, *, partition_by: str | None = None
) -> WriteResult:
    """Overwrite an entire Parquet table, even if the session uses dynamic partition overwrite."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    with (
        concurrent_output_writers(rows.sparkSession) if partition_by else nullcontext()
    ):
        writer.parquet(folder, mode="overwrite", partitionBy=partition_by)
    return WriteResult(
        folder, rows.sparkSession.read.schema(rows.schema).parquet(folder)
    )


def write_partition(
    rows: DataFrame, folder: str, column: str, value: str
) -> WriteResult:
    """Overwrite the ``column=value`` partition of a Parquet table, even if ``rows`` is empty."""
    if not re.fullmatch(r"[\w-]+", value):
        raise ValueError(f"{value!r} cannot name a partition")
    result = write_table(
        rows.drop(column), files.join_path(folder, f"{column}={value}")
    )
    return WriteResult(result.path, result.records.withColumn(column, F.lit(value)))


def write_catalog_table(rows: DataFrame, name: str, folder: str) -> WriteResult:
    """Save an external catalog table at ``folder``, where it can also be read as plain Parquet."""
    rows.write.saveAsTable(
        name,
        format="parquet",
        mode="overwrite",
        path=files.qualify_path(rows.sparkSession, folder),
    )
    return WriteResult(folder, rows.sparkSession.table(name))
