"""Test how the prior-purchase computation is partitioned across tasks."""

from pyspark.sql import functions as F

from clipledger import session
from clipledger.operators.customers import redemption_by_familiarity
from tests.helpers import assert_same_rows, make_ledger_df, capture_stages


def test_task_count_scales_with_ledger_size_and_hot_key_is_preaggregated(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 2000)
    visits = [
        ("", "m", None, None, "1", None, "20160102"),
        ("", "m", "c", "0.9", "1", "20160105", "20160106"),
    ]
    users = spark.range(30_000).select(
        F.least("id", F.lit(1000)).cast("string").alias("user_id")
    )
    rates = redemption_by_familiarity(
        users.crossJoin(F.broadcast(make_ledger_df(spark, visits).drop("user_id")))
    )
    stages = capture_stages(
        spark, lambda: assert_same_rows(rates, [(1, 30_000, 30_000, 1.0)])
    )
    largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert (largest_stage.numTasks(), largest_stage.shuffleReadRecords()) == (
        30,
        3 * 1001,
    )
