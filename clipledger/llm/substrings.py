"""Deduplicate passages across documents using Rabin-Karp hashes of all word windows.

Windows are shuffled into hash buckets, and each bucket is counted in a task. When documents share a window, the one
with the smallest id keeps it and all others mark it as a duplicate. Each document's duplicate windows are merged into
maximal spans, which are removed. Duplicates are always detected on the input text, not on the deduplicated text.

There are as many windows as words, so many are packed into each shuffle row. Each task first resolves duplicates among
its own documents, so even a passage found in a third of all documents reaches its bucket only once per block of text.
The bucket count grows with the corpus, and a second hash selects the bucket. This keeps both task memory and the
per-window collision probability (about 1 in 10**13) constant at any scale.

A terabyte-scale corpus has more buckets than a block has windows, which would make packing ineffective. Windows are
therefore radix-partitioned: first into wide bucket ranges, then from each range into narrower ones. With the default
sizes, one pass handles 64 GiB of text and two handle a petabyte. The result does not depend on the number of passes.

Null, empty and short texts have no windows. Rows with a null id are unordered, so nothing is removed from them and
they cause no removals elsewhere. Rows that share an id are each evaluated on their own text and are not deduplicated
against each other. An empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm import tasks
from clipledger.llm import text as texts
from clipledger.llm.rows import (
    utf8_bytes_or_empty,
    column,
    salted_join,
    unique_column_name,
)
from clipledger.llm.scratch import materialize
from clipledger.session import get_shuffle_partitions

# ``settled`` marks a window already known to be a duplicate. ``variant`` distinguishes texts that share an id.
WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("bucket", "<u4"),
        ("settled", "?"),
    ]
)
PACKED_SCHEMA = "range int, windows binary"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
DEDUP_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(SPAN_TYPE)),
        ("kept_text", pa.binary()),
    ]
)


@dataclass(frozen=True)
class SubstringDedup:
    """Finds duplicate sequences of ``width`` consecutive words across documents with integer ids.

    Each bucket receives the windows of about ``bucket_bytes`` of text. Tasks process ``block_windows`` windows at a
    time and partition them at most ``fan_out`` ways per pass.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    width: int = 13
    bucket_bytes: int = 4 * 2**20
    block_windows: int = 700_000
    fan_out: int = 2**14

    def __post_init__(self) -> None:
        if self.width < 1 or self.fan_out < 2:
            raise ValueError("width must be at least 1, and fan_out at least 2")

    def cut(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to every row.

        Spans are zero-based, end-exclusive word offsets. ``kept_text`` joins the remaining words with single spaces.
        """
        doc_id = column(self.id_column).cast("long")
        text = utf8_bytes_or_empty(self.text_column)
        total_bytes, has_duplicate_ids = docs.agg(
            F.sum(F.length(text)), F.count(doc_id) > F.count_distinct(doc_id)
        ).first()
        join_key = F.struct(
            doc_id.alias("id"),
            (F.hash(text) if has_duplicate_ids else F.lit(0)).alias("variant"),
        ).alias("key")
        duplicates_df = self._repeats(
            docs.filter(doc_id.isNotNull()).select(join_key, text.alias("text")),
            total_bytes or 0,
        )

        keyed_df = docs.select(
            join_key,
            F.struct("*").alias("values"),
            F.spark_partition_id().alias("origin"),
        )
        starts_column = unique_column_name(docs, "starts")
        joined_df = salted_join(
            keyed_df, duplicates_df, "key", "left", spread_by="origin"
        )
        result = tasks.make_row_udf(self._cut_text, DEDUP_RESULT_TYPE)(
            text, starts_column
        )
        new_columns = {name: result[name] for name in DEDUP_RESULT_TYPE.names} | {
            "kept_text": result["kept_text"].cast("string")
        }
        return (
            joined_df.select("values.*", F.col("starts").alias(starts_column))
            .withColumns(new_columns)
            .drop(starts_column)
        )

    def _repeats(self, docs: DataFrame, total_bytes: int) -> DataFrame:
        """Return one row per document with duplicates, where ``starts`` holds each duplicate window's first offset."""
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        num_buckets = num_partitions * (
            total_bytes // (num_partitions * self.bucket_bytes) + 1
        )
        range_widths = _range_widths(num_buckets, self.fan_out)
        # Sort so that a retried task builds the same blocks regardless of input row order.
        sorted_df = docs.select("key.*", "text").sortWithinPartitions("id", "variant")
        packed_df = tasks.map_batches(
            sorted_df, partial(self._deal, num_buckets, range_widths[0]), PACKED_SCHEMA
        )
        for current_width, next_width in pairwise(range_widths):
            repartitioned_df = _repartition_by_range(
                packed_df, math.ceil(num_buckets / current_width), num_partitions
            )
            packed_df = tasks.map_batches(
                repartitioned_df, partial(self._deal_again, next_width), PACKED_SCHEMA
            )
        by_bucket = packed_df.repartitionById(num_partitions, "range").groupBy("range")
        duplicates_df = by_bucket.applyInArrow(
            _make_bucket_counter(self.block_windows), "id long, variant int, start int"
        )
        per_document_df = duplicates_df.groupBy("id", "variant").agg(
            F.collect_list("start").alias("starts")
        )
        return materialize(
            per_document_df.select(F.struct("id", "variant").alias("key"), "starts"),
            "repeated-windows",
        )

    def _deal(
        self, num_buckets: int, range_width: int, batches: tasks.Batches
    ) -> tasks.Batches:
        """Hash, bucket and pack windows. Known duplicates need no more comparisons, so they are bucketed by document."""
        windows_per_doc = (
            self._windows(*row) for row, _ in groupby(tasks.iter_rows(batches))
        )
        for block in tasks.chunk_by_size(
            windows_per_doc,
            lambda doc_windows: len(doc_windows) + self.width,
            self.block_windows,
        ):
            windows = np.concatenate(block)
            block.clear()
            is_duplicate = _mark_duplicate_windows(windows)
            windows["settled"], windows["hash"][is_duplicate] = is_duplicate, 0
            windows["bucket"][is_duplicate] = (
                windows["id"][is_duplicate] ^ windows["variant"][is_duplicate]
            )
            windows["bucket"] %= np.uint32(num_buckets)
            yield _pack_windows(windows, range_width)

    def _deal_again(self, range_width: int, batches: tasks.Batches) -> tasks.Batches:
        for block in tasks.chunk_by_size(
            _unpack_windows(batches), len, self.block_windows
        ):
            yield _pack_windows(np.concatenate(block), range_width)

    def _windows(self, doc_id: int, variant: int, text: bytes) -> np.ndarray:
        """Return the distinct windows of a text, each with a 32-bit hash that selects its ``bucket``."""
        word_hashes = texts.word_hashes(text.split())
        hashes, starts = np.unique(
            texts.window_hashes(word_hashes, self.width), return_index=True
        )
        windows = np.zeros(len(hashes), WINDOW_DTYPE)
        windows["hash"], windows["id"], windows["variant"], windows["start"] = (
            hashes,
            doc_id,
            variant,
            starts,
        )
        windows["bucket"] = texts.window_hashes(
            word_hashes, self.width, texts.OTHER_BASE
        )[starts] >> np.uint64(32)
        return windows

    def _cut_text(
        self, text: bytes, duplicate_starts: list[int] | None
    ) -> tuple[int, int, list[tuple[int, int]], bytes]:
        words, spans = text.split(), []
        if duplicate_starts:
            hashes = texts.window_hashes(texts.word_hashes(words), self.width)
            starts = np.flatnonzero(np.isin(hashes, hashes[duplicate_starts]))
            spans = list(
                map(tuple, texts.merge_windows_into_spans(starts, self.width).tolist())
            )
        gaps = pairwise([(0, 0), *spans, (len(words), len(words))])
        kept_words = list(
            chain.from_iterable(words[start:end] for (_, start), (end, _) in gaps)
        )
        return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)


def _range_widths(num_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets per range after each pass, ending with 1."""
    num_passes = max(1, math.ceil(math.log(num_buckets, fan_out)))
    radix = min(fan_out, math.ceil(num_buckets ** (1 / num_passes)))
    return [radix**remaining_passes for remaining_passes in reversed(range(num_passes))]


def _repartition_by_range(
    packed_df: DataFrame, num_ranges: int, num_partitions: int
) -> DataFrame:
    """Co-locate rows by bucket range. With fewer ranges than partitions, each range is salted across several."""
    num_salts = math.ceil(num_partitions / num_ranges)
    salted_df = packed_df.withColumn(
        "lane", F.col("range") * num_salts + F.spark_partition_id() % num_salts
    )
    return salted_df.repartitionById(num_partitions, "lane").sortWithinPartitions(
        "range"
    )


def _make_bucket_counter(block_windows: int):
    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's duplicates block by block, retaining only each window's lowest-id occurrences so far."""
        canonical_windows = np.empty(0, WINDOW_DTYPE)
        for block in tasks.chunk_by_size(_unpack_windows(batches), len, block_windows):
            windows = np.concatenate([canonical_windows, *block])
            block.clear()
            is_duplicate = windows["settled"] | _mark_duplicate_windows(windows)
            canonical_windows = windows[~is_duplicate]
            yield pa.record_batch(
                {
                    name: windows[name][is_duplicate]
                    for name in ("id", "variant", "start")
                }
            )

    return find_duplicates


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the windows whose hash also occurs with a smaller document id."""
    order = np.argsort(windows["hash"])
    run_starts = texts.find_run_starts(windows["hash"][order])
    run_lengths = np.diff(run_starts, append=len(order))
    ids = windows["id"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, run_starts), run_lengths
    )
    return is_duplicate


def _pack_windows(windows: np.ndarray, range_width: int) -> pa.RecordBatch:
    """Serialize windows into one row per range, transposing the bytes to improve shuffle compression."""
    range_ids = windows["bucket"] // np.uint32(range_width)
    order = np.argsort(range_ids, kind="stable")
    run_starts = texts.find_run_starts(range_ids[order])
    records = windows.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize)
    payloads = [
        records[order[start:end]].T.tobytes()
        for start, end in pairwise([*run_starts, len(order)])
    ]
    return pa.record_batch(
        {
            "range": range_ids[order[run_starts]].astype(np.int32),
            "windows": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_windows(batches: tasks.Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for payload in tasks.values(batch["windows"]):
            yield np.frombuffer(payload, np.uint8).reshape(
                WINDOW_DTYPE.itemsize, -1
            ).T.copy().view(WINDOW_DTYPE).ravel()
