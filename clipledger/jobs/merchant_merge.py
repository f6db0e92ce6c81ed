"""Incremental updates to the merchant table from incoming online files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.functions.samples import SAMPLE_CLASSES
from clipledger.operators.merchants import CONSUMPTION_SCHEMA, count_merchant_samples
from clipledger.session import materialize
from clipledger.sinks.stored import KeyedTable, TableStore
from clipledger.sources.online import (
    list_online_files,
    parse_online_lines,
    read_online_lines,
)


class MerchantTable:
    """The stored merchant table and its log of processed files.

    Files are deduplicated by name. Counts and file names are committed in one transaction, so each file is
    counted exactly once, even if it is redelivered or a merge is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)
        self._counts = KeyedTable(
            self._store, "counts", CONSUMPTION_SCHEMA, ["merchant_id"]
        )
        self.merged_files = KeyedTable(
            self._store, "merged_files", "file_name string", ["file_name"]
        )

    def merge(
        self, online_paths: str | list[str], files_per_commit: int = 10_000
    ) -> int:
        """Merge new files and return how many were merged. Already processed files are not opened.

        Files are processed in name order, in batches of ``files_per_commit``, so a failure loses at most one batch.
        """
        if files_per_commit < 1:
            raise ValueError("files_per_commit must be positive")
        spark = self._store.spark
        input_files_df = (
            list_online_files(spark, online_paths)
            .groupBy("file_name")
            .agg(F.min("path").alias("path"))
        )
        new_files_df = materialize(
            input_files_df.join(self.merged_files.read(), "file_name", "left_anti")
        )
        merged_count, last_name = 0, ""
        while (
            batch := new_files_df.filter(F.col("file_name") > last_name)
            .orderBy("file_name")
            .take(files_per_commit)
        ):
            in_batch = F.col("file_name").between(
                batch[0].file_name, batch[-1].file_name
            )
            self._add(
                [row.path for row in batch],
                new_files_df.filter(in_batch).select("file_name"),
            )
            merged_count = merged_count + len(batch)
            last_name = batch[-1].file_name
        return merged_count

    def read(self) -> DataFrame:
        """Return the current merchant table."""
        return self._counts.read()

    def _add(self, paths: list[str], file_names_df: DataFrame) -> None:
        batch_counts_df = count_merchant_samples(
            parse_online_lines(read_online_lines(self._store.spark, paths))
        )
        with self._store.transaction():
            self._counts.upsert(self._counts.plus(batch_counts_df, SAMPLE_CLASSES))
            self.merged_files.upsert(file_names_df)
