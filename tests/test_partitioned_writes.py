"""Tests for writing the typed ledger partitioned by month."""

import pytest
from pyspark.sql import functions as F

from clipledger.jobs.loading import store_typed_ledger
from clipledger.sinks.outputs import OPEN_FILES_PER_TASK
from clipledger.sources.schemas import OFFLINE_COLUMNS
from tests.helpers import capture_stages, to_tuples


@pytest.mark.parametrize("months", [12, OPEN_FILES_PER_TASK + 6])
def test_partitioned_write_avoids_full_sort(spark, tmp_path, months):
    date_col = F.date_format(
        F.add_months(F.lit("2010-01-05"), (F.col("id") % months).cast("int")),
        "yyyyMMdd",
    )
    columns = (
        (date_col if name.startswith("date") else F.lit("1")).alias(name)
        for name in OFFLINE_COLUMNS
    )
    ledger = spark.range(months * 10, numPartitions=1).select(*columns)
    results = []
    stages = capture_stages(
        spark, lambda: results.append(store_typed_ledger(ledger, str(tmp_path)))
    )
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert [
        count for _, count in to_tuples(results[0].rows.groupBy("ledger_month").count())
    ] == [10] * months
