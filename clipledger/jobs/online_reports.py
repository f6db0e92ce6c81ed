"""Report jobs for the online ledger: coupon usage, merchant sample counts and top positive ratios."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.files import join_path
from clipledger.functions.formatting import fixed_decimals, format_report_line
from clipledger.functions.samples import SAMPLE_CLASSES
from clipledger.jobs.result import JobResult
from clipledger.operators import merchants, usage
from clipledger.operators.ordering import REPORT_LENGTH
from clipledger.session import materialize, run_concurrently
from clipledger.sinks.outputs import (
    WriteResult,
    write_catalog_table,
    write_csv,
    write_lines,
    write_report,
)
from clipledger.sources.online import parse_online_lines, read_online_lines
from clipledger.sources.tables import get_table_path

MERCHANT_TABLE = "online_consumption_table"


def run_usage_counts(
    spark: SparkSession, online_paths: str | list[str], output_dir: str
) -> JobResult:
    """Count uses per coupon in raw online files and write all counts and the top ten in descending order."""
    counts_df = materialize(
        usage.usage_counts(parse_online_lines(read_online_lines(spark, online_paths)))
    )
    outputs = {
        "usage_counts": write_lines(
            _format_usage_lines(counts_df), join_path(output_dir, "usage_counts")
        ),
        "usage_top10": write_usage_report(counts_df, output_dir),
    }
    return JobResult(counts_df, outputs)


def run_merchant_table(
    spark: SparkSession,
    online_paths: str | list[str],
    output_dir: str,
    table: str = MERCHANT_TABLE,
) -> JobResult:
    """Count samples per merchant in raw online files and write a catalog table, a sorted CSV and a preview."""
    table_result = save_merchant_table(
        parse_online_lines(read_online_lines(spark, online_paths)), output_dir, table
    )
    counts_df = table_result.records
    outputs = {
        "consumption_table": table_result,
        "consumption_csv": write_csv(
            counts_df.orderBy("merchant_id"), join_path(output_dir, "consumption_csv")
        ),
        "consumption_head10": _write_merchant_preview(counts_df, output_dir),
    }
    return JobResult(counts_df, outputs)


def run_positive_ratio(
    spark: SparkSession, output_dir: str, table: str = MERCHANT_TABLE
) -> JobResult:
    """Report the ten merchants with the highest positive ratio in the saved merchant table.

    The catalog may not persist between jobs. If the table is not registered, fall back to reading its Parquet
    files under ``output_dir``.
    """
    table_exists = spark.catalog.tableExists(table)
    counts_df = (
        spark.table(table)
        if table_exists
        else spark.read.parquet(get_table_path(output_dir, table))
    )
    top_merchants_df = materialize(merchants.top_merchants_by_ratio(counts_df))
    return JobResult(
        top_merchants_df,
        {"ratio_top10": _write_ratio_report(top_merchants_df, output_dir)},
    )


def run_summaries(online_df: DataFrame, output_dir: str) -> JobResult:
    """Write only the three ten-line reports, then read them back as numbered lines for the result's rows."""
    counts_df, usage_df = merchants.count_samples_and_usage(online_df)
    writers = {
        "usage_top10": lambda: write_usage_report(usage_df, output_dir),
        "consumption_head10": lambda: _write_merchant_preview(counts_df, output_dir),
        "ratio_top10": lambda: _write_ratio_report(
            merchants.positive_ratios(counts_df), output_dir
        ),
    }
    write_results = run_concurrently(online_df.sparkSession, *writers.values())
    outputs = dict(zip(writers, write_results, strict=True))
    report_dfs = (
        _read_numbered_lines(online_df.sparkSession, name, output.path)
        for name, output in outputs.items()
    )
    return JobResult(reduce(DataFrame.unionByName, report_dfs), outputs)


def save_merchant_table(
    online_df: DataFrame, output_dir: str, table: str = MERCHANT_TABLE
) -> WriteResult:
    """Save the sample counts per merchant as a catalog table stored under ``output_dir``."""
    return write_catalog_table(
        merchants.count_merchant_samples(online_df),
        table,
        get_table_path(output_dir, table),
    )


def write_usage_report(counts_df: DataFrame, output_dir: str) -> WriteResult:
    """Write the top ten coupons by usage count."""
    return write_report(
        _format_usage_lines(counts_df),
        join_path(output_dir, "usage_top10.txt"),
        REPORT_LENGTH,
    )


def _format_usage_lines(counts_df: DataFrame) -> DataFrame:
    return counts_df.orderBy(*usage.usage_sort_order()).select(
        format_report_line("coupon_id", "used_count")
    )


def _write_merchant_preview(counts_df: DataFrame, output_dir: str) -> WriteResult:
    lines_df = counts_df.orderBy("merchant_id").select(
        format_report_line("merchant_id", *SAMPLE_CLASSES)
    )
    return write_report(
        lines_df, join_path(output_dir, "consumption_head10.txt"), REPORT_LENGTH
    )


def _write_ratio_report(ratios_df: DataFrame, output_dir: str) -> WriteResult:
    line_col = format_report_line(
        "merchant_id", fixed_decimals(F.col("pos_ratio")), "pos_cnt", "total_cnt"
    )
    lines_df = ratios_df.orderBy(*merchants.ratio_sort_order()).select(line_col)
    return write_report(
        lines_df, join_path(output_dir, "ratio_top10.txt"), REPORT_LENGTH
    )


def _read_numbered_lines(spark: SparkSession, name: str, path: str) -> DataFrame:
    exploded_lines = F.posexplode(
        F.regexp_extract_all("value", F.lit(r"([^\n]*)\n"))
    ).alias("position", "line")
    numbered_df = spark.read.text(path, wholetext=True).select(exploded_lines)
    return numbered_df.select(
        F.lit(name).alias("report_name"),
        (F.col("position") + 1).alias("line_no"),
        "line",
    )
