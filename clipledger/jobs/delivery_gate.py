"""Header validation and routing for incoming in-store files: load into the ledger, use for scoring only, or reject."""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.functions.parsing import lower_ascii
from clipledger.jobs.result import JobResult
from clipledger.operators.skew import skew_aware_join
from clipledger.session import materialize, run_concurrently
from clipledger.sinks.outputs import write_table
from clipledger.sources.offline import CsvRecords, cell_value
from clipledger.sources.online import decode_uri
from clipledger.sources.schemas import HEADER_NAMES, OFFLINE_COLUMNS
from clipledger.sources.tables import get_table_path

log = logging.getLogger(__name__)

LEDGER = "ledger"
SCORING = "scoring"
REFUSED = "refused"


def admit_files(
    spark: SparkSession, ledger_paths: str | list[str], output_dir: str
) -> JobResult:
    """Route each in-store CSV file to the ledger or scoring table, or reject it, based on its header.

    Columns may appear in any order and case, but each must appear exactly once. Files with all seven are loaded into
    ``offline_ledger``, files missing only ``Date`` into ``offline_unlabelled``, and the rest are listed in
    ``refused_files``. All files are read before any table is overwritten, and the existing ledger is preserved if
    the input has no ledger file. The result has one row per file, with its verdict and row counts.
    """
    records = CsvRecords.by_line(spark.read, ledger_paths)
    files_df = materialize(_validate_headers(records))
    lines_df = records.rows.filter(~F.col("is_header")).select(
        _normalized_file_path(), "cells"
    )
    value_columns = (
        records.cell(F.col("positions")[column]).alias(column)
        for column in OFFLINE_COLUMNS
    )
    joined_df = skew_aware_join(
        lines_df, files_df.select("file_id", "verdict", "positions"), ["file_id"]
    )
    parsed_df = materialize(joined_df.select("file_id", "verdict", *value_columns))

    verdict = F.col("verdict")
    file_counts = dict(files_df.groupBy("verdict").count().collect())
    tables = {
        "offline_ledger": parsed_df.filter(verdict == LEDGER).select(*OFFLINE_COLUMNS),
        "offline_unlabelled": parsed_df.filter(verdict == SCORING)
        .select(*OFFLINE_COLUMNS)
        .drop("date_used"),
        "refused_files": files_df.filter(verdict == REFUSED).select(
            "file_name", "missing_columns"
        ),
    }
    if LEDGER not in file_counts:
        log.warning(
            "no delivered file has all columns of a ledger; the earlier ledger table is kept"
        )
        del tables["offline_ledger"]
    write_tasks = (
        partial(write_table, df, get_table_path(output_dir, name))
        for name, df in tables.items()
    )
    outputs = dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))
    metrics = {
        f"{category}_files": file_counts.get(category, 0)
        for category in (LEDGER, SCORING, REFUSED)
    }
    return JobResult(_build_report(files_df, parsed_df), outputs, metrics)


def _normalized_file_path() -> Column:
    """Hash the path into ``file_id``, first normalizing the URI slashes, which differ between listings and scans."""
    return F.xxhash64(F.replace("file_path", F.lit(":///"), F.lit(":/"))).alias(
        "file_id"
    )


def _validate_headers(records: CsvRecords) -> DataFrame:
    """Return the column ``positions``, ``missing_columns`` and ``verdict`` for each file, including empty files."""
    paths = pa.array(records.rows.inputFiles(), pa.string())
    paths_df = records.rows.sparkSession.createDataFrame(pa.table({"file_path": paths}))
    file_name = decode_uri(F.substring_index("file_path", "/", -1)).alias("file_name")
    normalized_headers = F.transform(
        "cells", lambda cell: lower_ascii(cell_value(cell))
    ).alias("titles")
    headers_df = records.rows.filter("is_header").select(
        _normalized_file_path(), normalized_headers
    )

    def find_index(name: str) -> Column:
        appears_once = (
            F.size(F.filter("titles", lambda header: header == name.lower())) == 1
        )
        return F.when(
            appears_once, F.array_position("titles", name.lower()).cast("int") - 1
        )

    missing_exprs = (
        F.when(F.col("positions")[column].isNull(), name)
        for column, name in HEADER_NAMES.items()
    )
    missing = F.col("missing_columns")
    verdict = F.when(F.size(missing) == 0, LEDGER).when(
        missing == F.lit([HEADER_NAMES["date_used"]]), SCORING
    )
    return (
        paths_df.select(_normalized_file_path(), file_name)
        .join(headers_df, "file_id", "left")
        .withColumn(
            "positions",
            F.struct(
                *(
                    find_index(name).alias(column)
                    for column, name in HEADER_NAMES.items()
                )
            ),
        )
        .withColumn("missing_columns", F.filter(F.array(*missing_exprs), F.isnotnull))
        .withColumn("verdict", verdict.otherwise(REFUSED))
        .drop("titles")
    )


def _build_report(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    has_coupon = F.col("coupon_id").isNotNull()
    verdict = F.col("verdict")
    counts_df = parsed_df.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(has_coupon & F.col("date_received").isNotNull()).alias("receipts"),
        F.count_if(has_coupon & F.col("date_used").isNotNull()).alias("uses"),
    )
    file_stats_df = files_df.join(counts_df, "file_id", "left").fillna(
        0, ["row_count", "receipts", "uses"]
    )
    return file_stats_df.select(
        *("file_name", "verdict", "missing_columns", "row_count"),
        F.when(verdict != REFUSED, F.col("receipts")).alias("receipts"),
        F.when(verdict == LEDGER, F.col("uses")).alias("uses"),
    )
