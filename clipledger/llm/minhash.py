"""Near-duplicate detection using MinHash and locality-sensitive hashing (LSH).

1. Convert each text to a set of word shingles and compute its MinHash signature with universal hash functions.
   Documents with identical shingle sets are collapsed into one node.
2. Bucket documents by signature band. Within each bucket, link documents as candidates if their signatures match
   in enough positions overall.
3. Within each candidate cluster, verify links against the full shingle sets.
4. Compute the connected components of the verified links to get the near-duplicate groups.

A large bucket or cluster whose members do not match, such as pages generated from one template, is split by prefix
filtering on the rarest shingles to avoid an all-pairs comparison.

Verified links have no false positives. The band width and the signature check are derived from the threshold, so
that each misses a pair exactly at the threshold with a probability of at most ``miss_chance``; more similar pairs
are far less likely to be missed.

Letters A-Z are lowercased. A text with fewer words than the shingle size forms a single shingle. Null and empty
texts have no shingles and are never linked, so they are kept. Null ids sort last, and rows that share an id are
treated as separate documents. Empty input produces an empty result.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clipledger.llm import tasks
from clipledger.llm import text as texts
from clipledger.llm.components import connected_components
from clipledger.llm.prefixes import build_prefix_filter_groups
from clipledger.llm.rows import (
    utf8_bytes_or_empty,
    column,
    filter_by_identity,
    row_identity,
    salted_join,
)
from clipledger.llm.scratch import materialize
from clipledger.llm.spanning import MatchFunction, SpanningForestBuilder

SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("signature", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)

# Number of shingles run through all hash functions at once, sized to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class NearDedup:
    """Finds documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``tile_members`` is the approximate limit on documents from one bucket or cluster that a task compares at a time.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    miss_chance: float = 1e-5
    tile_members: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self._band_miss_chance(1) > self.miss_chance:
            raise ValueError(
                "percent must lie in 1..100, with enough hashes to keep within miss_chance"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest band width that keeps the false-negative rate at the threshold within ``miss_chance``."""
        return max(
            width
            for width in range(1, self.hashes + 1)
            if self._band_miss_chance(width) <= self.miss_chance
        )

    @cached_property
    def least_agreement(self) -> int:
        """The number of matching signature positions that a pair at the threshold reaches with high probability."""
        n, p = self.hashes, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(tail <= self.miss_chance for tail in binomial_cdf)

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

        The component id is the smallest document id in the component. Fully identical rows get the same result.
        """
        return self._components(docs).select(
            F.col("row.id").alias(self.id_column),
            "n_shingles",
            F.col("root.id").alias("component_id"),
            (F.col("row") == F.col("root")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one copy of each component's first row with all columns unchanged."""
        root_rows = (
            self._components(docs).filter(F.col("row") == F.col("root")).select("row")
        )
        return filter_by_identity(
            docs, self._identity(), materialize(root_rows.distinct(), "first-rows")
        )

    def thin(self, docs: DataFrame, within: str) -> DataFrame:
        """Drop near-duplicates among rows with the same value in the ``within`` column, using signatures only.

        Intended for training data: it takes far fewer steps than ``drop`` and needs no ids. Texts are ordered by hash,
        and a text is dropped if its signature matches that of the first text in any of its buckets. Matches are not
        verified, so a text somewhat below the threshold may also be dropped. Rows with identical texts are kept or
        dropped together.
        """
        text = utf8_bytes_or_empty(self.text_column)
        group = F.xxhash64(column(within))
        node = F.xxhash64(group, text)
        sketch = tasks.make_row_udf(self._sketch, SKETCH_TYPE)(text)
        sketched = docs.select(
            node.alias("node"), group.alias("group"), sketch.alias("sketch")
        )
        sketches = materialize(
            sketched.select(
                "node", "group", "sketch.signature", "sketch.bands"
            ).distinct(),
            "sketches",
        )
        bands = sketches.select("node", "group", F.explode("bands").alias("band"))
        members = bands.select("node", F.xxhash64("group", "band").alias("bucket"))
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("first"), F.count("*").alias("count")
        )
        shared_buckets = materialize(
            buckets.filter(F.col("count") > 1), "shared-buckets"
        )
        pairs = salted_join(
            members, shared_buckets, "bucket", spread_by="node", counted=True
        ).select("node", "first")
        pairs = materialize(
            pairs.filter(F.col("node") != F.col("first")).distinct(), "pairs"
        )

        signatures = sketches.select("node", "signature")
        pairs_with_signature = salted_join(
            pairs, signatures.toDF("first", "other"), "first", spread_by="node"
        )
        match_udf = tasks.make_row_udf(
            lambda *pair: self._signature_matcher(list(pair))(0, [1])[0], pa.bool_()
        )
        duplicates = pairs_with_signature.join(signatures, "node").filter(
            match_udf("signature", "other")
        )
        duplicates = materialize(duplicates.select("node").distinct(), "near-copies")
        return docs.join(duplicates, node == duplicates["node"], "left_anti")

    def _band_miss_chance(self, width: int) -> float:
        return (1 - (self.percent / 100) ** width) ** (self.hashes // width)

    def _identity(self) -> Column:
        return row_identity(self.id_column, self.text_column)

    def _components(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``n_shingles`` and the first row of its component as ``root``."""
        keyed_texts = docs.select(
            self._identity().alias("row"),
            utf8_bytes_or_empty(self.text_column).alias("text"),
        )
        sketched = keyed_texts.select(
            "row", tasks.make_row_udf(self._sketch, SKETCH_TYPE)("text").alias("sketch")
        )
        sketches = materialize(sketched.select("row", "sketch.*"), "sketches")
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
        )
        shingle_sets = (
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("row").alias("node"), *sketch_aggs)
        )
        shingle_sets = materialize(shingle_sets, "shingle-sets")

        clusters = connected_components(
            self._candidate_links(shingle_sets, keyed_texts)
        )
        components = connected_components(
            self._confirmed_links(clusters, keyed_texts)
        ).hint("merge")
        roots = shingle_sets.join(components, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        joined = salted_join(
            sketches.select("row", "n_shingles", "digest"),
            roots,
            "digest",
            "left",
            spread_by="row",
        )
        return joined.select(
            "row", "n_shingles", F.coalesce("root", "row").alias("root")
        )

    def _candidate_links(
        self, shingle_sets: DataFrame, keyed_texts: DataFrame
    ) -> DataFrame:
        buckets = shingle_sets.select(
            F.explode("bands").alias("bucket"), "node", F.lit(self.hashes).alias("size")
        )
        signatures = shingle_sets.select("node", F.col("signature").alias("payload"))
        forest_builder = SpanningForestBuilder(
            self._signature_matcher, self.tile_members
        )
        return forest_builder.links(
            buckets, signatures, partial(self._regroup, keyed_texts)
        )

    def _confirmed_links(
        self, clusters: DataFrame, keyed_texts: DataFrame
    ) -> DataFrame:
        nodes = clusters.union(clusters.select("root", "root").distinct())
        candidates = materialize(_with_texts(nodes, keyed_texts), "candidates")
        members = candidates.select(
            F.xxhash64("root").alias("cluster"),
            "node",
            F.length("payload").alias("size"),
        )
        payloads = candidates.select("node", "payload")
        return SpanningForestBuilder(self._set_matcher, self.tile_members).links(
            members, payloads, partial(self._regroup, payloads)
        )

    def _regroup(self, keyed_texts: DataFrame, nodes: DataFrame) -> DataFrame:
        shingles_udf = tasks.make_row_udf(
            lambda text: self._shingles(text).view(np.int64), pa.list_(pa.int64())
        )
        shingle_sets = _with_texts(nodes, keyed_texts).select(
            "node", shingles_udf("payload").alias("elements")
        )
        return build_prefix_filter_groups(shingle_sets, self.percent)

    def _shingles(self, text: bytes) -> np.ndarray:
        words = texts.word_hashes(text.lower().split())
        return texts.distinct(
            texts.window_hashes(words, min(self.shingle_words, max(len(words), 1)))
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        """The coefficients of each hash function: a multiplier, an addend and its minimum's weight in the band key."""
        return np.random.default_rng(self.seed).integers(
            2**64, size=(3, self.hashes), dtype=np.uint64
        )

    def _sketch(self, text: bytes) -> tuple[int, bytes, bytes, np.ndarray]:
        """Compute a sketch by multiply-add-shift hashing of 32-bit keys. The signature stores one byte per minimum."""
        shingles, (multipliers, addends, band_weights) = (
            self._shingles(text),
            self._coefficients,
        )
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(self.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            hashed = keys[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            hashed += addends
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        min_hashes >>= np.uint64(32)
        banded = (min_hashes * band_weights)[
            : self.hashes - self.hashes % self.band_width
        ].reshape(-1, self.band_width)
        band_keys = banded.sum(axis=1).view(np.int64)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            min_hashes.astype(np.uint8).tobytes(),
            band_keys,
        )

    def _signature_matcher(self, payloads: list[bytes]) -> MatchFunction:
        signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            -1, self.hashes
        )
        return (
            lambda query, candidates: (signatures[candidates] == signatures[query]).sum(
                axis=1
            )
            >= self.least_agreement
        )

    def _set_matcher(self, payloads: list[bytes]) -> MatchFunction:
        shingle_sets = [self._shingles(text) for text in payloads]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = np.cumsum(sizes) - sizes
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def matches(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(vocabulary), bool)
            in_query[shingle_ids[offsets[query] : offsets[query] + sizes[query]]] = True
            overlap = np.add.reduceat(in_query[shingle_ids], offsets, dtype=np.int64)[
                candidates
            ]
            return 100 * overlap >= self.percent * (
                sizes[query] + sizes[candidates] - overlap
            )

        return matches


def _with_texts(nodes: DataFrame, keyed_texts: DataFrame) -> DataFrame:
    """Join distinct ``nodes`` to their text as ``payload``. Duplicate rows are dropped before the shuffle."""
    return (
        keyed_texts.toDF("node", "payload")
        .dropDuplicates(["node"])
        .join(nodes.hint("merge"), "node")
    )
