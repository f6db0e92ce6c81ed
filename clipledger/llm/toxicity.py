"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Spark counts the n-grams of the labelled sample by class. N-grams whose counts differ significantly from chance are
selected as features, each scaled by the log ratio of its frequency in toxic and clean text (Wang and Manning, 2012).
A logistic regression on these features and the text length produces the score. All counts are log-scaled, so one
repetitive text cannot dominate. Near-duplicates with the same label are deduplicated before sampling, so a frequently
copied text cannot dominate either.

Texts of any length are scored in full, and identical texts get the same score. A null or empty text has no n-grams
and is scored by the intercept alone. With no labelled data every score is 0.5; with only one class, scores are biased
towards that class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm import tasks
from clipledger.llm import text as texts
from clipledger.llm.logistic import SparseRows, fit_logistic, sigmoid
from clipledger.llm.minhash import NearDedup
from clipledger.llm.rows import utf8_bytes_or_empty
from clipledger.llm.sampling import draw_sample
from clipledger.llm.scratch import materialize

ORDERS = range(3, 7)

# Feature selection thresholds: an n-gram's minimum document frequency, and the minimum log-likelihood ratio of its
# class distribution against chance.
MIN_TEXTS, MIN_EVIDENCE = 3, 8.0
SMOOTHING, L1_PENALTY, L2_PENALTY = 0.5, 0.02, 0.3

# The two features besides the n-grams are the intercept and the log-scaled length, in units of LENGTH_UNIT characters.
LENGTH_UNIT = 2000
OTHER_L2_PENALTIES = (0.01, 0.1)

PREFILTER_SHIFT = np.uint64(64 - 18)
NGRAMS_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class NgramFeatures:
    """The hashes of the selected ``ngrams`` in ascending order, with their log-count ``ratios``."""

    ngrams: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the selected hashes' leading bits, which rejects nearly all other n-grams in one lookup."""
        prefilter = np.zeros(2 ** (64 - int(PREFILTER_SHIFT)), bool)
        prefilter[self.ngrams >> PREFILTER_SHIFT] = True
        return prefilter

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse feature indices and values: the scaled n-gram counts, then the intercept and the length."""
        normalized = texts.plain_text(text)
        counts = np.zeros(len(self.ngrams), np.int32)
        for hashes in texts.ngram_hashes(normalized, ORDERS):
            candidates = hashes[
                self._sieve.take((hashes >> PREFILTER_SHIFT).view(np.int64))
            ]
            positions = np.searchsorted(self.ngrams, candidates, side="right") - 1
            np.add.at(
                counts, positions[self.ngrams[positions] == candidates], np.int32(1)
            )
        matched = np.flatnonzero(counts > 0)
        extra_features = (1.0, np.log1p(len(normalized) / LENGTH_UNIT))
        indices = np.append(matched, (len(counts), len(counts) + 1))
        return indices, np.append(
            np.log1p(counts[matched]) * self.ratios[matched], extra_features
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted ``coefficients`` for the ``features``."""

    features: NgramFeatures
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        max_examples: int = 12_000,
        max_bytes: int = 64 * 2**20,
    ) -> "ToxicityModel":
        """Fit on rows of ``text`` and ``label`` (1: toxic), sampled down to ``max_examples`` and ``max_bytes``."""
        sample = draw_sample(
            NearDedup().thin(labelled, within="label"), max_examples, max_bytes
        )
        features = _select_informative_ngrams(sample.rows)
        entry_dtype = np.dtype([("column", np.int32), ("value", np.float32)])

        def pack_features(text: bytes) -> bytes:
            return np.rec.fromarrays(features.of(text), entry_dtype).tobytes()

        packed, labels, weights = sample.gather(
            tasks.make_row_udf(pack_features, pa.binary())("text")
        )
        row_ids = np.arange(len(packed)).repeat(
            [len(entries) // entry_dtype.itemsize for entries in packed]
        )
        entries = np.frombuffer(b"".join(packed), entry_dtype)
        width = len(features.ngrams)
        matrix = SparseRows(
            row_ids,
            entries["column"].astype(np.intp),
            entries["value"],
            (len(packed), width + 2),
        )
        l1 = np.append(np.full(width, L1_PENALTY), (0, 0))
        l2 = np.append(np.full(width, L2_PENALTY), OTHER_L2_PENALTIES)
        return cls(features, fit_logistic(matrix, labels == 1, weights, l1=l1, l2=l2))

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that each text is toxic."""
        return tasks.make_row_udf(self._score, pa.float64())(
            utf8_bytes_or_empty(text_column)
        )

    def _score(self, text: bytes) -> float:
        indices, values = self.features.of(text)
        return sigmoid(values @ self.coefficients[indices])


def _select_informative_ngrams(examples: DataFrame) -> NgramFeatures:
    labelled = examples.select(
        "text", (F.col("label").cast("int") == 1).alias("is_toxic")
    )
    partial_counts = tasks.map_batches(
        labelled, _count_ngrams, "ngram long, texts long, toxic long, clean long"
    )
    sums = (F.sum(name).alias(name) for name in ("texts", "toxic", "clean"))
    counts = materialize(
        partial_counts.groupBy("ngram").agg(*sums).filter(F.col("texts") >= MIN_TEXTS),
        "ngram-counts",
    )
    totals = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).first()
    selected = []
    if all(totals):
        toxic = F.col("toxic")
        clean = F.col("clean")
        prior = totals.toxic / sum(totals)
        ratio = F.log((toxic / prior + SMOOTHING) / (clean / (1 - prior) + SMOOTHING))
        llr = _g_test_term(toxic, (toxic + clean) * prior) + _g_test_term(
            clean, (toxic + clean) * (1 - prior)
        )
        informative = counts.filter(llr >= MIN_EVIDENCE)
        selected = sorted(
            (ngram % 2**64, value)
            for ngram, value in informative.select("ngram", ratio).collect()
        )
    return NgramFeatures(
        np.array([row[0] for row in selected], np.uint64),
        np.array([row[1] for row in selected]),
    )


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum log-scaled n-gram counts per block of texts. Counts are integers, so totals do not depend on partitioning."""

    def compute_log_counts(
        text: bytes, is_toxic: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.concatenate(
            list(texts.ngram_hashes(texts.plain_text(text), ORDERS))
        )
        ngrams, counts = np.unique(hashes, return_counts=True)
        bit_lengths = np.frexp(counts)[1].astype(np.uint8)
        return (
            ngrams.view(np.int64),
            bit_lengths * is_toxic,
            bit_lengths * (not is_toxic),
        )

    counts_per_text = (compute_log_counts(*row) for row in tasks.iter_rows(batches))
    for block in tasks.chunk_by_size(
        counts_per_text, lambda arrays: len(arrays[0]), NGRAMS_PER_BLOCK
    ):
        ngrams, toxic, clean = map(np.concatenate, zip(*block, strict=True))
        encoded = pa.array(ngrams).dictionary_encode()
        sums = (
            np.bincount(encoded.indices, weights).astype(np.int64)
            for weights in (None, toxic, clean)
        )
        yield pa.record_batch(
            [encoded.dictionary, *sums], ["ngram", "texts", "toxic", "clean"]
        )
