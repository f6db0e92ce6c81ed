"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition is a leaf that sorts its digests into runs. In each round, partitions whose IDs differ only
in the lowest remaining bits send their runs to a common parent, as in a binomial reduction tree. The parent merges
them and keeps one entry per text, with its minimum ID and row count. The digest space is range-partitioned with
one tree per range, so even a root merges only a short run. A heavily duplicated text, even one that makes up a
third of the corpus, takes a single entry in any run.

To guard against digest collisions, entries must also match on length and an independent hash at every level.

Texts are compared after collapsing consecutive whitespace to one space, and null is treated as empty. Null IDs sort
last. Exactly one row is kept among tied or identical rows. Empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.rows import (
    filter_by_identity,
    row_identity,
    salted_join,
    text_or_empty,
)
from clipledger.llm.scratch import materialize
from clipledger.session import get_shuffle_partitions

# Matches any whitespace sequence except a single space, which is already normalized.
IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
RANGES_PER_PARTITION = 4


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of each text."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class ExactDedup:
    """Finds rows with duplicate text.

    Each round combines ``bits_per_round`` binomial steps, merging up to ``2**bits_per_round`` runs. One digest
    range is allocated per ``run_length`` rows to bound the length of a run.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    bits_per_round: int = 4
    run_length: int = 20_000
    digest: Callable[[Column], Column] = sha256

    def __post_init__(self) -> None:
        if self.bits_per_round < 1 or self.run_length < 1:
            raise ValueError("bits_per_round and run_length must be positive")

    def mark(self, df: DataFrame) -> DataFrame:
        """Return the ID, ``keep_id``, ``group_size``, ``kept`` and binary ``digest`` for each input row."""
        fingerprints_df = self._fingerprints(df)
        joined_df = salted_join(
            fingerprints_df,
            materialize(self._groups(fingerprints_df), "text-groups"),
            "fingerprint",
            spread_by="place",
        )
        return joined_df.select(
            F.col("place.row.id").alias(self.id_column),
            F.col("first.row.id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("place.serial") == F.col("first.serial")).alias("kept"),
            "fingerprint.digest",
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated rows with all columns unchanged."""
        first_rows_df = self._groups(self._fingerprints(df)).select("first.row")
        return filter_by_identity(
            df,
            row_identity(self.id_column, self.text_column),
            materialize(first_rows_df, "first-rows"),
        )

    def _fingerprints(self, df: DataFrame) -> DataFrame:
        """Fingerprint the texts in one pass. Materialize the result to keep the tie-breaking serial numbers stable."""
        normalized_df = df.select(
            row_identity(self.id_column, self.text_column).alias("row"),
            F.regexp_replace(
                text_or_empty(self.text_column), IRREGULAR_SPACE, " "
            ).alias("text"),
        )
        text = F.col("text")
        fingerprint = F.struct(
            self.digest(text).alias("digest"),
            F.octet_length(text).alias("length"),
            F.xxhash64(text).alias("witness"),
        )
        sort_key = F.struct("row", F.monotonically_increasing_id().alias("serial"))
        columns = (
            fingerprint.alias("fingerprint"),
            sort_key.alias("place"),
            F.spark_partition_id().alias("node"),
        )
        return materialize(normalized_df.select(*columns), "fingerprints")

    def _groups(self, df: DataFrame) -> DataFrame:
        """Tree-merge the fingerprints and return one row per group with ``fingerprint``, ``first`` and ``size``."""
        num_rows, max_leaf_id = df.agg(F.count("*"), F.max("node")).first()
        num_ranges = max(
            RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            num_rows // self.run_length + 1,
        )
        runs_df = _build_leaf_runs(df, num_ranges)
        for _ in range(0, (max_leaf_id or 0).bit_length(), self.bits_per_round):
            runs_df = _merge_runs(
                runs_df.withColumn("node", F.shiftright("node", self.bits_per_round))
            )
        return runs_df.select(F.inline_outer("run"))


def _build_leaf_runs(df: DataFrame, num_ranges: int) -> DataFrame:
    entries_df = df.groupBy("node", "fingerprint").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    leading_bits = F.conv(F.hex(F.substring("fingerprint.digest", 1, 4)), 16, 10).cast(
        "long"
    )
    run = F.sort_array(F.collect_list(F.struct("fingerprint", "first", "size")))
    return entries_df.groupBy(
        F.shiftright(leading_bits * num_ranges, 32).alias("range"), "node"
    ).agg(run.alias("run"))


def _merge_runs(runs_df: DataFrame) -> DataFrame:
    """Merge the runs at each node, keeping the first entry per fingerprint and summing the group sizes.

    Spark sorts an array of structs by finding and merging its ascending runs, so the sort acts as a multiway merge.
    """
    merged, bounds = F.col("merged"), F.col("cuts")

    def is_group_boundary(position: Column) -> Column:
        return ~F.get(merged, position)["fingerprint"].eqNullSafe(
            F.get(merged, position - 1)["fingerprint"]
        )

    def merge_group(start: Column, end: Column) -> Column:
        sizes = F.slice(merged, start + 1, end - start)["size"]
        return merged[start].withField(
            "size",
            F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n),
        )

    num_groups = F.size(bounds) - 1
    return (
        runs_df.groupBy("range", "node")
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
        .withColumn(
            "cuts", F.filter(F.sequence(F.lit(0), F.size(merged)), is_group_boundary)
        )
        .withColumn(
            "run",
            F.zip_with(
                F.slice(bounds, 1, num_groups),
                F.slice(bounds, 2, num_groups),
                merge_group,
            ),
        )
        .select("range", "node", "run")
    )
