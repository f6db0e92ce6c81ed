"""Interpretable quality rules learned from the statistics of labelled texts.

Statistics are computed in a single pass over each full text. Their ratios are the features of a decision list in
which each rule identifies one type of low-quality text. Texts that match no rule are kept.

A null or empty text is evaluated with all counts and ratios set to 0. Identical texts get the same result. With fewer
than three low-quality examples, no rules are learned and every text is kept.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm import tasks
from clipledger.llm import text as texts
from clipledger.llm.decision_list import DecisionList
from clipledger.llm.rows import utf8_bytes_or_empty
from clipledger.llm.sampling import draw_sample

REPEAT_WINDOW = 5

# Byte values counted for each character class. Word characters are counted by their UTF-8 leading byte.
CHARACTER_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
CHARACTER_CLASS_MASKS = np.array(
    [
        [byte in members for byte in range(256)]
        for members in CHARACTER_CLASSES.values()
    ],
    np.int64,
)
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

# Each ratio's numerator and denominator.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRules:
    """A learned decision list of rules for rejecting low-quality text."""

    rejections: DecisionList

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        max_examples: int = 20_000,
        max_bytes: int = 128 * 2**20,
    ) -> "QualityRules":
        """Fit rules on ``text`` and ``label`` (1 = good), sampling up to ``max_examples`` and ``max_bytes``."""
        features = build_quality_features(compute_text_statistics("text"))
        rows, labels, weights = draw_sample(labelled, max_examples, max_bytes).gather(
            F.array(*features.values())
        )
        feature_values = np.array(rows, float).reshape(len(rows), len(features)).T
        return cls(
            DecisionList.learn(
                dict(zip(features, feature_values, strict=True)), labels != 1, weights
            )
        )

    def judge(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the ``COUNT_FIELDS`` columns, the first matching rejection ``rule`` (or null) and a ``kept`` flag."""
        counts = compute_text_statistics(text_column)
        rule = self.rejections.first_match(build_quality_features(counts))
        return docs.withColumns(
            {
                **{name: counts[name] for name in COUNT_FIELDS},
                "rule": rule,
                "kept": rule.isNull(),
            }
        )


def compute_text_statistics(text_column: str = "text") -> Column:
    """Return a struct column with the ``COUNT_FIELDS`` of each text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. Repeated words are those covered by
    a word 5-gram that occurs more than once in the text, including its first occurrence.
    """
    return tasks.make_row_udf(
        _compute_text_counts, pa.struct([(name, pa.int64()) for name in COUNT_FIELDS])
    )(utf8_bytes_or_empty(text_column))


def build_quality_features(counts: Column) -> dict[str, Column]:
    """Build the feature columns available to rules: the ``RATIOS`` of a text's statistics and its word count."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": counts["n_words"].cast("double")}


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = texts.word_hashes(text.split())
    _, ngram_ids, ngram_counts = np.unique(
        texts.window_hashes(words, REPEAT_WINDOW),
        return_inverse=True,
        return_counts=True,
    )
    n_repeat_words = np.diff(
        texts.merge_windows_into_spans(
            np.flatnonzero(ngram_counts[ngram_ids] > 1), REPEAT_WINDOW
        )
    ).sum()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    char_counts = CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_distinct_words = len(texts.distinct(words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        n_distinct_words,
        int(n_repeat_words),
        len(lines),
        n_dup_lines,
        *char_counts.tolist(),
    )
