"""Test how many receipts each task groups during the train/validation split."""

from clipledger import session
from clipledger.model.evaluation import split_examples
from clipledger.model.features import training_features
from clipledger.model.logistic import ModelSettings
from clipledger.model.vectors import FeatureEncoder
from tests.helpers import (
    assert_same_rows,
    make_ledger_df,
    session_settings,
    capture_stages,
)

SETTINGS = ModelSettings(FeatureEncoder(("user_id",), 64))
NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def test_task_count_scales_with_receipts_and_duplicates_cause_no_skew(
    spark, tmp_path, monkeypatch
):
    rows = [
        (f"{n * 7919**3}", "m", "c", "0.9", "1", "20160105", None)
        for n in [*range(2000), *[0] * 2000]
    ]
    ledger_dir = f"{tmp_path}/week 1+2 50%"
    make_ledger_df(spark, rows).coalesce(1).write.parquet(ledger_dir)
    features = training_features(spark.read.parquet(ledger_dir))
    results = []
    expected = split_examples(features, SETTINGS)
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        stages = capture_stages(
            spark, lambda: results.append(split_examples(features, SETTINGS))
        )
    grouping_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert (
        grouping_stage.shuffleReadRecords() == 2000 and grouping_stage.numTasks() >= 20
    )
    assert_same_rows(results[0].collect(), expected.collect())
