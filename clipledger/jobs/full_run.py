"""Pipeline that runs all five report jobs in sequence."""

import pyarrow as pa
from pyspark.sql import SparkSession

from clipledger.jobs.online_reports import (
    run_merchant_table,
    run_positive_ratio,
    run_usage_counts,
)
from clipledger.jobs.predictions import run_predictions
from clipledger.jobs.result import JobResult
from clipledger.jobs.time_distribution import run_time_distribution

RUN_SUMMARY_SCHEMA = (
    "output_name string, step_no int, job_name string, row_count bigint"
)


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. Subsequent steps are not run."""

    def __init__(self, step_no: int, job_name: str, cause: Exception):
        super().__init__(f"step {step_no}, {job_name}, failed: {cause}")
        self.step_no = step_no
        self.job_name = job_name


def run_all(
    spark: SparkSession,
    online_paths: str | list[str],
    ledger_paths: str | list[str],
    receipt_paths: str | list[str],
    output_dir: str,
    *,
    multiline: bool = False,
) -> JobResult:
    """Run all report jobs in order and return a summary with the row count read back from each output.

    Each job overwrites its own outputs, so an interrupted pipeline is safe to rerun.
    """
    steps = {
        "coupon_usage_counts": lambda: run_usage_counts(
            spark, online_paths, output_dir
        ),
        "merchant_consumption_table": lambda: run_merchant_table(
            spark, online_paths, output_dir
        ),
        "coupon_time_distribution": lambda: run_time_distribution(
            spark, ledger_paths, output_dir, multiline=multiline
        ),
        "merchant_positive_ratio_top10": lambda: run_positive_ratio(spark, output_dir),
        "redemption_predictions": lambda: run_predictions(
            spark, ledger_paths, receipt_paths, output_dir, multiline=multiline
        ),
    }
    summary_rows, outputs, metrics = [], {}, {}
    for step_no, (job_name, run_step) in enumerate(steps.items(), start=1):
        try:
            result = run_step()
            summary_rows += [
                {
                    "output_name": name,
                    "step_no": step_no,
                    "job_name": job_name,
                    "row_count": output.records.count(),
                }
                for name, output in result.outputs.items()
            ]
        except Exception as error:
            raise StepFailedError(step_no, job_name, error) from error
        outputs |= result.outputs
        metrics |= result.metrics
    return JobResult(
        spark.createDataFrame(pa.Table.from_pylist(summary_rows), RUN_SUMMARY_SCHEMA),
        outputs,
        metrics,
    )
