"""Report job for the distribution of in-store coupon usage within the month."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clipledger.files import join_path
from clipledger.functions.formatting import format_report_line, short_decimals
from clipledger.jobs.result import JobResult
from clipledger.operators.timing import USE_SHARE_COLUMNS, coupon_time_shares
from clipledger.session import materialize
from clipledger.sinks.outputs import write_lines
from clipledger.sources.offline import read_offline_csv


def run_time_distribution(
    spark: SparkSession,
    ledger_paths: str | list[str],
    output_dir: str,
    *,
    multiline: bool = False
) -> JobResult:
    """Write early-, mid- and late-month usage shares from in-store CSV files, sorted lexicographically by coupon ID."""
    ledger_df = read_offline_csv(
        spark, ledger_paths, by_header=True, needs_date=True, multiline=multiline
    )
    shares_df = materialize(coupon_time_shares(ledger_df))
    line_col = format_report_line(
        "coupon_id", *(short_decimals(F.col(column)) for column in USE_SHARE_COLUMNS)
    )
    output = write_lines(
        shares_df.orderBy("coupon_id").select(line_col),
        join_path(output_dir, "time_distribution"),
    )
    return JobResult(shares_df, {"time_distribution": output})
