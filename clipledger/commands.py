"""CLI commands. Each takes a SparkSession and its options, and returns a ``JobResult``."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clipledger import files, plans
from clipledger.jobs import (
    delivery_gate,
    full_run,
    loading,
    online_reports,
    predictions,
    time_distribution,
)
from clipledger.jobs.late_reports import StoredLedger, StoredTimeCounts
from clipledger.jobs.merchant_merge import MerchantTable
from clipledger.jobs.result import JobResult
from clipledger.model.features import TRAINING_CUTOFF
from clipledger.model.logistic import DEFAULT_SETTINGS, ModelSettings, RedemptionModel
from clipledger.model.vectors import HASH_BUCKETS, FeatureEncoder
from clipledger.sinks.outputs import write_table
from clipledger.sources import tables
from clipledger.streaming import running_tables, sources
from clipledger.streaming.ingest import LedgerIngest
from clipledger.streaming.late_redemptions import LateRedemptions
from clipledger.streaming.learning import ModelUpdates
from clipledger.streaming.scoring import ReceiptScoring

# Ingestion accepts any in-store file. The purchase date column is optional for scoring but required for a ledger.
INGEST_SOURCES = {"csv": sources.offline_csv, "parquet": sources.offline_parquet}
RECEIPT_SOURCES = INGEST_SOURCES | {"csv": sources.receipts_csv}
LEDGER_SOURCES = INGEST_SOURCES | {"csv": sources.ledger_csv}

# Streaming jobs that only need one input directory, with their sources by file format. The first is the default.
STREAMS = {
    "ingest": (LedgerIngest, INGEST_SOURCES),
    "usage-counts": (running_tables.UsageCounts, {"csv": sources.online_text}),
    "merchant-table": (
        running_tables.MerchantConsumption,
        {"csv": sources.online_text},
    ),
    "time-distribution": (running_tables.CouponTimeShares, LEDGER_SOURCES),
    "weekly-activity": (running_tables.WeeklyActivity, LEDGER_SOURCES),
    "receipt-states": (running_tables.ReceiptStates, {"parquet": sources.late_reports}),
}

# Incrementally updated tables, keyed by the name of the command or stream that maintains them.
INCREMENTAL_TABLES = {
    "merge-online": MerchantTable,
    "apply-reports": StoredLedger,
    "refresh-time-counts": StoredTimeCounts,
    "stream-scores": ReceiptScoring,
    "stream-learning": ModelUpdates,
    "stream-late-redemptions": LateRedemptions,
    **{name: job_class for name, (job_class, _) in STREAMS.items()},
}


def predict(
    spark: SparkSession,
    ledger_paths: list[str],
    receipt_paths: list[str],
    output_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    buckets: int = HASH_BUCKETS,
    penalty: float = DEFAULT_SETTINGS.penalty,
    multiline: bool = False,
) -> JobResult:
    """Train and validate the redemption model, and write a probability for each receipt to score."""
    options = {"model_dir": model_dir, "cutoff": cutoff, "multiline": multiline}
    settings = ModelSettings(FeatureEncoder(buckets=buckets), penalty)
    return predictions.run_predictions(
        spark, ledger_paths, receipt_paths, output_dir, settings=settings, **options
    )


def export_offline(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Export a data directory's in-store ledger as gzip CSV."""
    return loading.export_offline(tables.offline_ledger(spark, data_dir), output_dir)


def typed_ledger(
    spark: SparkSession, data_dir: str, output_dir: str, month: str | None = None
) -> JobResult:
    """Write the in-store ledger with typed columns, partitioned by month, and quarantine malformed rows."""
    ledger_df = tables.offline_ledger(spark, data_dir)
    if month:
        return loading.replace_typed_month(ledger_df, output_dir, month)
    return loading.store_typed_ledger(ledger_df, output_dir)


def history_features(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Write user, merchant and coupon redemption history features for every training and scoring receipt."""
    return JobResult(plans.receipt_history_features(spark, data_dir, output_dir), {})


def merge_online(
    spark: SparkSession, online_paths: list[str], output_dir: str
) -> JobResult:
    """Merge new online files into the stored merchant table, processing each file exactly once."""
    table = MerchantTable(spark, output_dir)
    new_file_count = table.merge(online_paths)
    return JobResult(table.read(), {}, {"new_files": new_file_count})


def apply_reports(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Upsert a data directory's late reports into the stored ledger, creating it on the first run."""
    return JobResult(plans.receipt_late_upsert(spark, data_dir, output_dir), {})


def refresh_time_counts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Apply late reports to the stored early-, mid- and late-month usage counts, creating them on the first run."""
    return JobResult(plans.coupon_time_counts_refresh(spark, data_dir, output_dir), {})


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_dir: str | None = None
) -> JobResult:
    """Run a predefined query, and write its result as Parquet or show its first rows."""
    result_df: DataFrame = getattr(plans, query)(spark, data_dir)
    if output_dir is None:
        result_df.show(truncate=40)
        return JobResult(result_df, {})
    output = write_table(result_df, tables.get_table_path(output_dir, query))
    return JobResult(output.records, {query: output})


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output_dir: str,
    file_format: str | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> JobResult:
    """Incrementally update a table from files arriving in a directory."""
    job_class, sources_by_format = STREAMS[stream]
    source = sources_by_format.get(file_format or next(iter(sources_by_format)))
    if source is None:
        raise SystemExit(f"the stream {stream} cannot read {file_format} files")
    job = job_class(spark, output_dir)
    job.start(source(spark, inbox, batch_bytes), every).awaitTermination()
    return JobResult(job.read(), {})


def stream_scores(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    file_format: str = "csv",
    every: str | None = None,
    batch_bytes: int | None = None,
) -> JobResult:
    """Use a saved model to score receipts arriving in a directory."""
    job = ReceiptScoring(spark, output_dir)
    receipts_df = RECEIPT_SOURCES[file_format](spark, inbox, batch_bytes)
    job.start(
        receipts_df, lambda: RedemptionModel.load(spark, model_dir), every
    ).awaitTermination()
    return JobResult(job.read(), {})


def stream_learning(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    model_dir: str | None = None,
    memory: float = 1,
    file_format: str = "csv",
    every: str | None = None,
    batch_bytes: int | None = None,
) -> JobResult:
    """Incrementally train a new or saved redemption model on labelled receipts arriving in a directory."""
    job = ModelUpdates(
        spark,
        output_dir,
        RedemptionModel.load(spark, model_dir) if model_dir else None,
        memory,
    )
    job.start(
        LEDGER_SOURCES[file_format](spark, inbox, batch_bytes), every
    ).awaitTermination()
    return JobResult(job.read(), {})


def stream_late_redemptions(
    spark: SparkSession,
    inbox: str,
    reports_inbox: str,
    output_dir: str,
    file_format: str = "csv",
    every: str | None = None,
    batch_bytes: int | None = None,
) -> JobResult:
    """Join the late report stream to unused receipts in the ledger stream."""
    job = LateRedemptions(spark, output_dir)
    ledger_df = LEDGER_SOURCES[file_format](spark, inbox, batch_bytes)
    job.start(
        ledger_df, sources.late_reports(spark, reports_inbox, batch_bytes), every
    ).awaitTermination()
    return JobResult(job.read(), {})


def snapshot(
    spark: SparkSession, keeper: str, kept_dir: str, table: str, output_dir: str
) -> JobResult:
    """Write a snapshot of an incremental table to a data directory as a plain Parquet table."""
    if not files.exists(spark, kept_dir):
        raise SystemExit(f"there is no table in {kept_dir}")
    output = write_table(
        INCREMENTAL_TABLES[keeper](spark, kept_dir).read(),
        tables.get_table_path(output_dir, table),
    )
    return JobResult(output.records, {table: output})


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "all": full_run.run_all,
    "usage-counts": online_reports.run_usage_counts,
    "merchant-table": online_reports.run_merchant_table,
    "time-distribution": time_distribution.run_time_distribution,
    "positive-ratio": online_reports.run_positive_ratio,
    "predict": predict,
    "score": predictions.run_scoring,
    "load-online": loading.load_online,
    "load-offline": loading.load_offline,
    "admit-offline": delivery_gate.admit_files,
    "export-offline": export_offline,
    "typed-ledger": typed_ledger,
    "history-features": history_features,
    "merge-online": merge_online,
    "apply-reports": apply_reports,
    "refresh-time-counts": refresh_time_counts,
    "query": run_query,
    "stream": run_stream,
    "stream-scores": stream_scores,
    "stream-learning": stream_learning,
    "stream-late-redemptions": stream_late_redemptions,
    "snapshot": snapshot,
}
