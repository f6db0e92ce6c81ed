"""Tests for transactional keyed and partitioned tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipledger import session
from clipledger.sinks.stored import KeyedTable, PartitionedTable, TableStore
from tests.helpers import SimulatedCrash, assert_same_rows, get_executed_plan, to_tuples

SCHEMA = "key string, amount bigint"


def make_amounts_df(spark, **values):
    return spark.createDataFrame(
        pa.table({"key": list(values), "amount": list(values.values())})
    )


def make_keyed_table(store, name="amounts"):
    return KeyedTable(store, name, SCHEMA, ["key"], max_layers=3)


def read_committed(spark, store_dir, name="amounts"):
    return dict(to_tuples(make_keyed_table(TableStore(spark, store_dir), name).read()))


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    expected = {}
    assert read_committed(spark, str(tmp_path)) == expected
    for updates in (
        {"a": 1, "b": 1},
        {"b": 0, "c": 2},
        {"a": 3},
        {"c": 0, "d": 0},
        {"b": 5},
        {"a": 0},
    ):
        store = TableStore(spark, str(tmp_path))
        with store.transaction():
            make_keyed_table(store).upsert(
                make_amounts_df(spark, **updates), delete_where=F.col("amount") == 0
            )
        expected = {
            key: amount for key, amount in (expected | updates).items() if amount
        }
        assert read_committed(spark, str(tmp_path)) == expected
        assert len(store.parts["amounts"]) <= 3


def test_deltas_are_added_to_stored_counters(spark, tmp_path):
    table = make_keyed_table(TableStore(spark, str(tmp_path)))
    table.replace(make_amounts_df(spark, a=1, b=2))
    assert dict(
        to_tuples(table.plus(make_amounts_df(spark, b=-2, c=7), ["amount"]))
    ) == {"b": 0, "c": 7}


def test_filters_to_changed_keys_before_deduplication_window(spark, tmp_path):
    table = make_keyed_table(TableStore(spark, str(tmp_path)))
    table.replace(make_amounts_df(spark, a=1, b=2))
    table.upsert(make_amounts_df(spark, b=5, c=1))
    totals = table.plus(make_amounts_df(spark, b=1), ["amount"])
    window_input_plan = get_executed_plan(totals).partition("Window [")[2]
    assert window_input_plan.index(
        "Exchange hashpartitioning"
    ) < window_input_plan.index("BroadcastHashJoin")
    assert to_tuples(totals) == [("b", 6)]


def test_full_table_read_sorts_only_within_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    table = make_keyed_table(TableStore(spark, str(tmp_path)))
    initial = {f"k{n}": 1 for n in range(2000)}
    updates = {f"k{n}": 2 for n in range(1000, 3000)}
    table.replace(make_amounts_df(spark, **initial))
    table.upsert(make_amounts_df(spark, **updates))
    df = table.read()
    assert "Sort" not in get_executed_plan(df).partition("Exchange hashpartitioning")[2]
    assert (
        max(count for _, count in to_tuples(df.groupBy(F.spark_partition_id()).count()))
        <= 100
    )
    assert_same_rows(df, (initial | updates).items())


def test_failed_transaction_rolls_back_all_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        make_keyed_table(store).upsert(make_amounts_df(spark, a=1))
    with pytest.raises(SimulatedCrash), store.transaction():
        make_keyed_table(store).upsert(make_amounts_df(spark, a=2))
        make_keyed_table(store, "other").upsert(make_amounts_df(spark, b=2))
        raise SimulatedCrash
    assert (
        dict(to_tuples(make_keyed_table(store).read()))
        == read_committed(spark, str(tmp_path))
        == {"a": 1}
    )
    assert read_committed(spark, str(tmp_path), "other") == {}
    assert len(store.superseded_folders()) == 2


def test_rejects_conflicting_commit_from_stale_writer(spark, tmp_path):
    first_store = TableStore(spark, str(tmp_path))
    second_store = TableStore(spark, str(tmp_path))
    with first_store.transaction():
        make_keyed_table(first_store).upsert(make_amounts_df(spark, a=1))
    with pytest.raises(FileExistsError), second_store.transaction():
        make_keyed_table(second_store).upsert(make_amounts_df(spark, a=2))
    assert read_committed(spark, str(tmp_path)) == {"a": 1}


def test_overwrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        TableStore(spark, str(tmp_path)), "amounts", SCHEMA, F.col("key").substr(1, 1)
    )
    table.replace_partitions(make_amounts_df(spark, a1=1, b1=3))
    table.append(make_amounts_df(spark, a2=2))
    assert_same_rows(table.read(["a"]), [("a1", 1), ("a2", 2)])
    unaffected_files = table.read(["b"]).inputFiles()
    table.replace_partitions(make_amounts_df(spark, a3=4, c1=5))
    assert_same_rows(table.read(), [("a3", 4), ("b1", 3), ("c1", 5)])
    assert_same_rows(table.read(["a", "z"]), [("a3", 4)])
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_compacts_fragmented_partition(spark, tmp_path):
    table = PartitionedTable(
        TableStore(spark, str(tmp_path)), "amounts", SCHEMA, F.col("key"), max_parts=2
    )
    for amount in range(3):
        table.append(make_amounts_df(spark, a=amount))
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read(), [("a", 0), ("a", 1), ("a", 2)])
