"""Jobs that train the redemption model on in-store CSV files and score receipts."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clipledger.files import join_path
from clipledger.jobs.result import JobResult
from clipledger.model.evaluation import split_examples, validate
from clipledger.model.features import TRAINING_CUTOFF, training_features
from clipledger.model.fitting import fit_examples
from clipledger.model.logistic import DEFAULT_SETTINGS, ModelSettings, RedemptionModel
from clipledger.session import run_concurrently, spread
from clipledger.sinks.outputs import write_csv
from clipledger.sources.offline import read_offline_csv

log = logging.getLogger(__name__)


def run_predictions(
    spark: SparkSession,
    ledger_paths: str | list[str],
    receipt_paths: str | list[str],
    output_dir: str,
    *,
    model_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    settings: ModelSettings = DEFAULT_SETTINGS,
    multiline: bool = False,
) -> JobResult:
    """Train on ledger receipts before ``cutoff`` and write a redemption probability for each receipt to score.

    A model fitted on a random 80% split produces the ``validation_auc`` metric. A second model, fitted on all of
    the same materialized examples, scores the receipts and is saved if ``model_dir`` is given. Scoring and
    validation run concurrently. All file headers are validated before any output is overwritten; only the
    receipt files may omit ``Date``.
    """
    ledger_df = read_offline_csv(
        spark, ledger_paths, by_header=True, needs_date=True, multiline=multiline
    )
    receipts_df = read_offline_csv(
        spark, receipt_paths, by_header=True, multiline=multiline
    )
    examples, _ = run_concurrently(
        spark,
        lambda: split_examples(training_features(spread(ledger_df), cutoff), settings),
        lambda: _validate_header(receipts_df),
    )

    def fit_and_score() -> JobResult:
        model = fit_examples(examples, settings)
        if model_dir:
            model.save(spark, model_dir)
        return _publish(
            model.predict(spread(receipts_df)).drop("merchant_id"),
            output_dir,
            "predictions",
        )

    metrics, scoring_result = run_concurrently(
        spark, lambda: validate(examples, settings).first(), fit_and_score
    )
    log.info(
        "area under ROC on %d held-out receipts: %s",
        metrics.validation_rows,
        metrics.validation_auc,
    )
    return replace(scoring_result, metrics=metrics.asDict())


def run_scoring(
    spark: SparkSession,
    model_dir: str,
    receipt_paths: str | list[str],
    output_dir: str,
    *,
    multiline: bool = False,
    ignore_headers: bool = False,
) -> JobResult:
    """Score receipts from CSV files with a saved model. The ``Date`` column is optional.

    Columns are read by position in the standard order. A reordered header is rejected unless ``ignore_headers`` is set.
    """
    receipts_df = read_offline_csv(
        spark, receipt_paths, refuse_reordered=not ignore_headers, multiline=multiline
    )
    if not ignore_headers:
        _validate_header(receipts_df)
    return _publish(
        RedemptionModel.load(spark, model_dir).predict(spread(receipts_df)),
        output_dir,
        "scores",
    )


def _validate_header(receipts_df: DataFrame) -> None:
    """Force a scan so that an invalid header fails the job before existing scores are overwritten."""
    log.info("%d rows to score", receipts_df.count())


def _publish(scores_df: DataFrame, output_dir: str, name: str) -> JobResult:
    write_result = write_csv(scores_df, join_path(output_dir, name))
    return JobResult(
        write_result.records.toDF(*scores_df.columns), {name: write_result}
    )
