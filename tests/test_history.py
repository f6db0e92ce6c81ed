"""Test redemption history features on synthetic receipts with hot keys."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipledger.model.history import ENTITY_KEYS, with_history
from clipledger.sources.schemas import ID_COLUMNS
from tests.helpers import assert_same_rows, get_executed_plan


def receipts(count, labels):
    rng = random.Random(count)
    return [
        {
            **{
                name: rng.choice(
                    ["busy"] * 5 + [None, ""] + [str(rng.randrange(25))] * 3
                )
                for name in ID_COLUMNS
            },
            "date_received": f"{date(2016, 1, 1) + timedelta(rng.randrange(50)):%Y%m%d}",
            "label": rng.choice(labels),
        }
        for _ in range(count)
    ]


def expected_history_counts(row, keys, training):
    if row["date_received"] == "never" or any(row[key] is None for key in keys):
        return None, None
    date_str = row["date_received"]
    cutoff = f"{date(int(date_str[:4]), int(date_str[4:6]), int(date_str[6:])) - timedelta(16):%Y%m%d}"
    history = [
        rec
        for rec in training
        if rec["date_received"] <= cutoff and all(rec[key] == row[key] for key in keys)
    ]
    return len(history), sum(rec["label"] == 1 for rec in history)


@pytest.mark.parametrize(
    "hot_rows", [1, 500, 10**9], ids=["many hot ids", "few hot ids", "no hot id"]
)
def test_history_is_independent_of_hot_key_threshold(spark, hot_rows):
    training, scoring = receipts(1000, [0.0, 1.0]), receipts(100, [None])
    scoring += [row | {"date_received": "never"} for row in scoring[:10]]
    expected = [
        (
            data_set,
            *row.values(),
            *(
                count
                for keys in ENTITY_KEYS.values()
                for count in expected_history_counts(row, keys, training)
            ),
        )
        for data_set, rows in (("training", training), ("scoring", scoring))
        for row in rows
    ]
    tables = pa.Table.from_pylist(training), pa.Table.from_pylist(scoring).drop_columns(
        "label"
    )
    assert_same_rows(
        with_history(*map(spark.createDataFrame, tables), hot_rows=hot_rows), expected
    )


def test_history_uses_three_shuffles_and_avoids_skew_from_duplicates(spark):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).cast("string")
    id_cols = (skewed_id.alias(name) for name in ID_COLUMNS)
    df = spark.range(120_000).select(
        *id_cols, F.lit("20160105").alias("date_received"), F.lit(0.0).alias("label")
    )
    history = with_history(df, df.limit(0))
    assert get_executed_plan(history).count("Exchange hashpartitioning") == 3
    assert (
        history.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000
    )
