"""Tests for joins where most rows have no match and the lookup table cannot be broadcast."""

import pytest
from pyspark.sql import functions as F

from clipledger.jobs.late_reports import StoredLedger
from clipledger.operators.skew import bloom_filter_join
from clipledger.sources.schemas import OFFLINE_COLUMNS
from tests.helpers import assert_same_rows, capture_stages

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr("clipledger.operators.skew.FILTER_WORDS", 16)
    df = spark.range(3000).select(
        "id", F.nullif(F.col("id") % 1000, F.lit(7)).alias("key")
    )
    lookup_df = spark.range(0, 1500, 3).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        bloom_filter_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_rows_without_updates_are_shuffled_only_on_write(spark, tmp_path):
    constant_cols = {name: F.lit("20160105") for name in OFFLINE_COLUMNS[1:]}
    df = spark.range(20_000).withColumns(
        {"user_id": F.col("id").cast("string"), **constant_cols}
    )
    reported_at = F.lit("2016-02-01").cast("timestamp_ntz").alias("reported_at")
    updates_df = df.filter("id < 100").select(
        F.col("id").alias("update_id"), reported_at, *OFFLINE_COLUMNS
    )
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.create(df)
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in capture_stages(spark, lambda: ledger.apply(updates_df))
        )
        < 25_000
    )
    assert tuple(ledger.read().agg(F.count("*"), F.count("update_id")).first()) == (
        20_000,
        100,
    )
