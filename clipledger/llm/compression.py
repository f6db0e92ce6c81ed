"""Text quality classifier that compares compression ratios under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. A dictionary only helps at the start of its input,
so the full text is compressed in short chunks and the sizes are summed. The main feature is the difference between
the two totals per input byte. Platt scaling, fitted on held-out texts, converts it to a probability. Repetitive text
compresses to almost nothing under either dictionary and shows no difference, so the compressed size per input byte
is used as a second feature.

Identical texts get identical scores. Null or empty text scores 0. If either label has too few examples to train and
calibrate the dictionaries, all other texts get the smoothed proportion of good examples (0.5 with no examples).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from clipledger.llm.logistic import SparseRows, fit_logistic, sigmoid
from clipledger.llm.rows import utf8_bytes_or_empty
from clipledger.llm.sampling import draw_sample
from clipledger.llm.tasks import make_row_udf

LEVEL, PIECE_BYTES = 3, 512

# Hold out every third example per label from dictionary training to calibrate the score.
CALIBRATION_STEP = 3

# Segment length, match length and minimum number of chunks required by the dictionary trainer.
SEGMENT_BYTES, MATCH_BYTES, MIN_PIECES = 200, 8, 8


@dataclass(frozen=True)
class CompressionModel:
    """Holds the (bad, good) dictionaries, if trained, and the ``coefficients`` for the intercept and two features."""

    dictionaries: tuple[bytes, ...]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        max_examples: int = 6000,
        max_bytes: int = 16 * 2**20,
        dictionary_bytes: int = 2**16,
    ) -> "CompressionModel":
        """Fit on ``text`` and ``label`` (1 = good), using a sample capped by ``max_examples`` and ``max_bytes``."""
        texts, labels, weights = draw_sample(
            labelled_df, max_examples, max_bytes
        ).gather()
        is_good = labels == 1
        indices_by_label = np.flatnonzero(~is_good), np.flatnonzero(is_good)
        holdout_indices = np.concatenate(
            [indices[::CALIBRATION_STEP] for indices in indices_by_label]
        )
        train_indices = (
            np.setdiff1d(indices, holdout_indices) for indices in indices_by_label
        )
        corpora = [
            [chunk for i in indices for chunk in _split_into_chunks(texts[i])]
            for indices in train_indices
        ]
        if min(map(len, corpora)) < MIN_PIECES:
            return cls(
                (),
                np.log([(weights[is_good].sum() + 1) / (weights[~is_good].sum() + 1)]),
            )
        dictionaries = tuple(
            _train_dictionary(chunks, dictionary_bytes) for chunks in corpora
        )
        features = np.array(
            [
                _compute_compression_features(texts[i], dictionaries)
                for i in holdout_indices
            ]
        )
        return cls(
            dictionaries,
            _fit_platt_scaling(
                features, is_good[holdout_indices], weights[holdout_indices]
            ),
        )

    def score(self, text_column: str = "text") -> Column:
        """Return a column with the probability that each text is of good quality."""
        return make_row_udf(self._score, pa.float64())(utf8_bytes_or_empty(text_column))

    def _score(self, text: bytes) -> float:
        return (
            sigmoid(
                self.coefficients
                @ (1, *_compute_compression_features(text, self.dictionaries))
            )
            if text
            else 0.0
        )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + PIECE_BYTES] for start in range(0, len(text), PIECE_BYTES)
    ]


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    dictionary = zstandard.train_dictionary(
        size, chunks, k=SEGMENT_BYTES, d=MATCH_BYTES, level=LEVEL, split_point=1
    )
    return dictionary.as_bytes()


@lru_cache(maxsize=2)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compute_compression_features(
    text: bytes, dictionaries: Sequence[bytes]
) -> tuple[float, ...]:
    """Return the good dictionary's savings over the bad one and its compressed output size, both per input byte."""
    if not dictionaries:
        return ()
    chunks = _split_into_chunks(text)
    bad_size, good_size = (
        sum(map(len, map(compressor.compress, chunks)))
        - len(chunks) * len(compressor.compress(b""))
        for compressor in map(_build_compressor, dictionaries)
    )
    return (bad_size - good_size) / len(text), good_size / len(text)


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on smoothed targets to avoid overconfidence on small samples."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-6)
    design_matrix = np.column_stack([np.ones(len(features)), (features - mean) / std])
    coefficients = fit_logistic(SparseRows.of(design_matrix), targets, weights, l2=0.01)
    slopes = coefficients[1:] / std
    return np.append(coefficients[0] - slopes @ mean, slopes)
