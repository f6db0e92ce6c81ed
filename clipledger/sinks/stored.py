"""Parquet tables with crash-safe incremental updates.

Changes only write new Parquet directories, which become visible once a small versioned commit file lists them.
A run interrupted before the commit leaves the tables unchanged, and all tables in a store commit atomically. A store
supports one writer at a time and any number of readers.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipledger import files
from clipledger.operators.skew import skew_aware_join
from clipledger.session import default_settings, materialize, tasks_for

# By default, Spark's parallel file listing runs one task per directory, which costs far more than the listing itself.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TableStore:
    """A directory of tables at its latest commit. ``version`` is zero-based and is -1 before the first commit."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.version = -1
        self.parts: dict[str, list[str]] = {}
        self._data = files.join_path(root_dir, "data")
        self._commits = files.join_path(root_dir, "commits")
        if commit := files.read_latest_version(spark, self._commits):
            self.version = commit["version"]
            self.parts = commit["parts"]

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self.version < 0

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit all changes made inside the block, or roll them back on failure."""
        previous_parts = dict(self.parts)
        next_version = self.version + 1
        try:
            yield
            files.publish_version(
                self.spark, self._commits, next_version, {"parts": self.parts}
            )
        except BaseException:
            self.parts = previous_parts
            raise
        self.version = next_version

    def write(self, rows: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write ``rows`` to a new directory and return its parts: its relative path, or one path per partition."""
        name = uuid.uuid4().hex
        path = files.join_path(self._data, name)
        rows.write.parquet(path, partitionBy=partition_by)
        return (
            [f"{name}/{part}" for part in files.list_names(self.spark, path)]
            if partition_by
            else [name]
        )

    def read(self, parts: Iterable[str], schema: str) -> DataFrame:
        """Read the given parts, returning an empty DataFrame if there are none."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        with default_settings(
            self.spark,
            {LISTING_TASKS_SETTING: self.spark.sparkContext.defaultParallelism},
        ):
            return reader.parquet(
                *(files.join_path(self._data, part) for part in parts)
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories. A retention policy may delete them while no job is running."""
        referenced = {
            part.partition("/")[0] for parts in self.parts.values() for part in parts
        }
        dir_names = files.list_names(self.spark, self._data)
        return [
            files.join_path(self._data, name)
            for name in dir_names
            if name not in referenced
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Each upsert adds a delta layer, and reads return the latest row per key. At ``max_layers`` layers
    the table is compacted into one, which also bounds the number of rows per key that a task must process.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        key: Sequence[str],
        max_layers: int = 16,
    ):
        self._store = store
        self._name = name
        self._schema = f"{schema}, _layer int, _deleted boolean"
        self._key = list(key)
        self._max_layers = max_layers

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys_df`` to avoid sorting the rest of the table."""
        return self._newest_rows(self._layers, keys_df)

    def plus(self, deltas_df: DataFrame, counter_columns: Sequence[str]) -> DataFrame:
        """Return the stored counters plus the deltas for each key in ``deltas_df``. New keys start at 0."""
        deltas_df = materialize(deltas_df)
        stored_df = self.read(deltas_df).select(
            *self._key, F.struct(*counter_columns).alias("_stored")
        )
        totals = {
            name: F.col(name) + F.coalesce(F.col("_stored")[name], F.lit(0))
            for name in counter_columns
        }
        return (
            deltas_df.join(stored_df, self._key, "left")
            .withColumns(totals)
            .drop("_stored")
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._add_layer([], rows, None)

    def upsert(
        self, rows: DataFrame, *, delete_where: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead.

        Returns the upserted rows read back from storage, so that using them does not trigger recomputation.
        """
        if len(self._layers) >= self._max_layers:
            self.replace(self.read())
        self._add_layer(self._layers, rows, delete_where)
        return self._newest_rows(self._layers[-1:])

    @property
    def _layers(self) -> list[str]:
        return self._store.parts.get(self._name, [])

    def _add_layer(
        self, base_layers: list[str], rows: DataFrame, is_deleted: Column | None
    ) -> None:
        metadata = {
            "_layer": F.lit(len(base_layers)),
            "_deleted": (
                F.lit(False) if is_deleted is None else is_deleted.eqNullSafe(True)
            ),
        }
        self._store.parts[self._name] = base_layers + self._store.write(
            rows.withColumns(metadata)
        )

    def _newest_rows(
        self, layers: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._store.read(layers, self._schema)
        if layers and keys_df is not None:
            df = skew_aware_join(df, keys_df.select(*self._key), self._key, "inner")
        elif len(layers) > 1:
            # Without this repartition, the window would first sort each input split, however large once decompressed.
            df = df.repartition(tasks_for(df), *self._key)
        if len(layers) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc("_layer"))
            )
            df = df.withColumn("_age", row_number).filter(F.col("_age") == 1)
        return df.filter(~F.col("_deleted")).drop("_layer", "_deleted", "_age")


class PartitionedTable:
    """A table without a primary key, where a change rewrites only the affected partitions.

    ``partition_expr`` gives each row's partition value, which must contain only letters, digits and dashes.
    A partition is compacted once appends fragment it across more than ``max_parts`` directories.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        partition_expr: Column,
        max_parts: int = 16,
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._partition = partition_expr
        self._max_parts = max_parts

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {value for (value,) in rows.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected = (
            part
            for part in self._parts
            if partitions is None or _parse_partition_value(part) in partitions
        )
        return self._store.read(selected, self._schema)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` and compact any partition that exceeds ``max_parts``."""
        self._store.parts[self._name] = self._parts + self._write(rows)
        part_counts = Counter(map(_parse_partition_value, self._parts))
        if fragmented_partitions := {
            value for value, count in part_counts.items() if count > self._max_parts
        }:
            self.replace_partitions(self.read(fragmented_partitions))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        new_parts = self._write(rows)
        replaced = set(map(_parse_partition_value, new_parts))
        self._store.parts[self._name] = [
            part for part in self._parts if _parse_partition_value(part) not in replaced
        ] + new_parts

    @property
    def _parts(self) -> list[str]:
        return self._store.parts.get(self._name, [])

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows``, rebalancing so that small partitions get one file and large ones are split across tasks."""
        return self._store.write(
            rows.withColumn("part", self._partition).hint("rebalance", "part"), "part"
        )


def _parse_partition_value(part: str) -> str:
    return part.rpartition("=")[2]
