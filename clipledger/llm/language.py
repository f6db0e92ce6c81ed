"""Language identification using averaged embeddings of hashed character n-grams and a linear softmax classifier.

The model is trained with stochastic gradient descent on random variable-length snippets from a bounded,
language-balanced sample. Snippets from held-out texts calibrate the softmax temperature and the minimum score needed
to reach the target precision. Predictions below that threshold are rejected. N-grams not seen in training have no
learned embedding, so unknown scripts score low.

Prediction averages over the full text, and identical texts get identical predictions. Null texts and texts without
letters are labelled ``und`` with score 0 and rejected, as are all texts if there was no usable training data. Ties
are broken by language code in ascending order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.rows import utf8_bytes_or_empty
from clipledger.llm.sampling import draw_sample
from clipledger.llm.tasks import make_row_udf
from clipledger.llm.text import ngram_hashes, plain_text

UNDETERMINED = "und"
PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)

ORDERS = range(2, 5)
BUCKET_BITS = 18
DIMENSIONS = 16
SHORTEST_SNIPPET, LONGEST_SNIPPET = 8, 256

# Each embedding gets only a fraction of a snippet's gradient, so it needs a higher learning rate. Both decay to zero.
EMBEDDING_RATE, OUTPUT_RATE = 8.0, 0.02

# Hold out one fifth of each language's texts for calibration.
CALIBRATION_STEP, CALIBRATION_SNIPPETS = 5, 500
TEMPERATURES = np.geomspace(0.25, 4, 33)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. The ``output`` weights have one column per language and are already temperature-scaled."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    least_score: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        max_examples: int = 8000,
        max_bytes: int = 16 * 2**20,
        steps_per_language: int = 5000,
        precision: float = 0.995,
        seed: int = 0,
    ) -> "LanguageModel":
        """Fit on ``text`` and ``label``, using a sample capped by ``max_examples`` and ``max_bytes``.

        ``precision`` is the fraction of accepted predictions that must be correct on the calibration snippets.
        """
        examples_df = labelled_df.select("text", F.col("label").cast("string"))
        texts, labels, _ = draw_sample(examples_df, max_examples, max_bytes).gather()
        texts_by_lang: dict[str, list[str]] = {}
        for text, label in zip(map(plain_text, texts), labels.tolist(), strict=True):
            if _has_letter(text):
                texts_by_lang.setdefault(label, []).append(text)
        languages = tuple(sorted(texts_by_lang))
        rng = np.random.default_rng(seed)
        if not languages:
            return cls((), np.empty(0), np.empty(0), 1.0)

        corpora = [
            (texts_by_lang[lang], len(texts_by_lang[lang]) // CALIBRATION_STEP)
            for lang in languages
        ]
        train_data = _sample_snippets(
            [corpus[holdout_size:] for corpus, holdout_size in corpora], rng
        )
        embeddings, output_weights = _train(
            train_data, steps_per_language * len(languages), len(languages), rng
        )
        calibration_data = _sample_snippets(
            [corpus[:holdout_size] or corpus for corpus, holdout_size in corpora], rng
        )
        snippets, targets = zip(
            *islice(calibration_data, CALIBRATION_SNIPPETS * len(languages)),
            strict=True,
        )
        logits = (
            np.array([_mean_embedding(embeddings, snippet) for snippet in snippets])
            @ output_weights
        )
        temperature, min_score = _calibrate(logits, np.array(targets), precision)
        return cls(languages, embeddings, output_weights / temperature, min_score)

    def predict(self, text_column: str = "text") -> Column:
        """Return a struct column with the most likely ``lang``, its probability ``score`` and a ``rejected`` flag."""
        return make_row_udf(self._predict, PREDICTION_TYPE)(
            utf8_bytes_or_empty(text_column)
        )

    def _predict(self, text: bytes) -> tuple[str, float, bool]:
        normalized_text = plain_text(text)
        if not self.languages or not _has_letter(normalized_text):
            return UNDETERMINED, 0.0, True
        probs = _softmax(
            _mean_embedding(self.embeddings, normalized_text) @ self.output
        )
        return (
            self.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() < self.least_score),
        )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams_to_buckets(text: str) -> Iterator[np.ndarray]:
    return (
        (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        for hashes in ngram_hashes(text, ORDERS)
    )


def _mean_embedding(embeddings: np.ndarray, text: str) -> np.ndarray:
    total, count = np.zeros(DIMENSIONS), 0
    for buckets in _hash_ngrams_to_buckets(text):
        total += np.einsum("ij->j", embeddings.take(buckets, axis=0))
        count += len(buckets)
    return total / count


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_snippets(
    corpora: Sequence[Sequence[str]], rng: np.random.Generator
) -> Iterator[tuple[str, int]]:
    """Yield random (snippet, language index) pairs indefinitely, cycling through the languages."""
    while True:
        for lang_index, corpus in enumerate(corpora):
            text = corpus[rng.integers(len(corpus))]
            length = round(
                SHORTEST_SNIPPET * (LONGEST_SNIPPET / SHORTEST_SNIPPET) ** rng.random()
            )
            start = rng.integers(max(len(text) - length, 0) + 1)
            yield text[start : start + length], lang_index


def _train(
    snippets: Iterator[tuple[str, int]],
    num_steps: int,
    num_languages: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, num_languages)
    ).astype(np.float32)
    for step, (snippet, lang_index) in enumerate(islice(snippets, num_steps)):
        buckets, counts = np.unique(
            next(_hash_ngrams_to_buckets(snippet)), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights)
        error[lang_index] -= 1
        error *= 1 - step / num_steps
        embeddings[buckets] = vectors - np.outer(
            frequencies, EMBEDDING_RATE * (output_weights @ error)
        )
        output_weights -= np.outer(hidden, OUTPUT_RATE * error)
    return embeddings, output_weights


def _calibrate(
    logits: np.ndarray, targets: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that minimizes log loss and the lowest score threshold that achieves ``precision``."""

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(targets)), targets] + 1e-12
        ).mean()

    temperature = min(TEMPERATURES, key=log_loss)
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores)
    precision_at_k = (logits.argmax(axis=1) == targets)[order].cumsum() / np.arange(
        1, len(order) + 1
    )
    return float(temperature), float(
        scores[order][precision_at_k >= precision].min(initial=precision)
    )
