"""Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al., 2017).

The first filter stores the member keys. The second stores the first filter's false positives among the remaining
keys, the third stores the member keys that match the second, and so on until no false positives remain. The first
filter to reject a key determines its membership. Every level is built in Spark; only the filter bits are collected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clipledger.llm.scratch import materialize
from clipledger.llm.tasks import map_batches, make_batch_udf

# Each level has a false positive rate of at most about 1 / 2**MIN_HASHES.
MIN_HASHES = 6
MAX_CASCADE_BYTES = 256 * 2**20


class CascadeTooLarge(ValueError):
    """Raised when the filters would exceed the size limit for broadcasting to executors."""


@dataclass(frozen=True)
class _BloomHasher:
    """Maps a key to ``hashes`` bit positions in ``words`` 64-bit words. Each level uses a different ``seed``."""

    words: int
    hashes: int
    seed: int

    def bits_of(self, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each key and hash function."""
        digests = b"".join(xxh3_128_digest(key.encode(), self.seed) for key in keys)
        base, stride = (
            np.frombuffer(digests, "<u8").reshape(-1, 2, 1).transpose(1, 0, 2)
        )
        hash_values = (
            (base + stride * np.arange(self.hashes, dtype=np.uint64)) >> np.uint64(16)
        ).astype(np.int64)
        return (hash_values >> 6) % self.words, 1 << (hash_values & 63)


@dataclass(frozen=True)
class _Level:
    hashing: _BloomHasher
    bits: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hasher: _BloomHasher) -> "_Level":
        def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_indices, masks = hasher.bits_of(batch["key"].to_pylist())
                yield pa.record_batch(
                    {"word": word_indices.ravel(), "mask": masks.ravel()}
                )

        word_masks = (
            map_batches(df, hash_keys, "word long, mask long")
            .groupBy("word")
            .agg(F.bit_or("mask"))
            .toArrow()
        )
        bits = np.zeros(hasher.words, np.int64)
        bits[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(hasher, df.sparkSession.sparkContext.broadcast(bits))

    def passes(self, keys: Sequence[str]) -> np.ndarray:
        word_indices, masks = self.hashing.bits_of(keys)
        return (self.bits.value[word_indices] & masks).all(axis=1)

    def passing(self, df: DataFrame) -> DataFrame:
        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(self.passes(batch.to_pylist()))

        return df.filter(make_batch_udf(might_contain, pa.bool_())("key"))


@dataclass(frozen=True)
class BloomCascade:
    """Membership filter that is exact for its member keys and universe. Other keys may be false positives."""

    levels: tuple[_Level, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a string ``key`` column, ignoring duplicates and nulls.

        The first level is sized to produce about as many false positives as there are member keys. The cascade
        therefore takes a few bytes per member and grows only logarithmically with the universe. Raises
        ``CascadeTooLarge`` before building a level that would push the total size over ``max_bytes``.
        """
        include_df = materialize(
            members_df.select("key").dropna().distinct(), "listed-keys"
        )
        universe_df = universe_df.select("key").dropna()
        num_keys = include_df.count()
        universe_ratio = universe_df.agg(F.approx_count_distinct("key")).first()[
            0
        ] // max(num_keys, 1)
        levels, exclude_df, total_bytes = [], None, 0
        while num_keys:
            num_hashes = (
                MIN_HASHES if levels else max(MIN_HASHES, universe_ratio.bit_length())
            )
            hasher = _BloomHasher(
                math.ceil(num_keys * num_hashes / math.log(2) / 64),
                num_hashes,
                seed=len(levels),
            )
            total_bytes += 8 * hasher.words
            if total_bytes > max_bytes:
                raise CascadeTooLarge(f"the cascade needs more than {max_bytes} bytes")
            level = _Level.of(include_df, hasher)
            false_positives_df = (
                level.passing(exclude_df)
                if levels
                else level.passing(universe_df)
                .distinct()
                .join(include_df, "key", "anti")
            )
            levels.append(level)
            include_df, exclude_df = (
                materialize(false_positives_df, "false-positives"),
                include_df,
            )
            num_keys = include_df.count()
        return cls(tuple(levels))

    def contains(self, keys: Sequence[str]) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels before any rejects it."""
        is_member, candidates = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes([keys[index] for index in candidates])]
            is_member[candidates] ^= True
        return is_member

    def lists(self, key: Column | str) -> Column:
        """Return a boolean column that tests each string for membership. Null values yield false."""

        def is_member(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.contains(batch.fill_null("").to_pylist())
                & np.asarray(batch.is_valid())
            )

        return make_batch_udf(is_member, pa.bool_())(key)
