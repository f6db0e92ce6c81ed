"""Queries that run each operator with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset
of the documents, and ``pages`` (page_id, url). Every query returns one row per row of the table it evaluates.
"""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.compression import CompressionModel
from clipledger.llm.exact import ExactDedup
from clipledger.llm.language import LanguageModel
from clipledger.llm.minhash import NearDedup
from clipledger.llm.mixing import Mixer, MixPlan, assign_cyclic_weights
from clipledger.llm.pieces import PieceTokenizer
from clipledger.llm.quality_rules import QualityRules
from clipledger.llm.sampling import get_labelled_texts
from clipledger.llm.substrings import SubstringDedup
from clipledger.llm.toxicity import ToxicityModel
from clipledger.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, UrlFilter
from clipledger.sources.tables import get_table_path


class HoldoutFold(NamedTuple):
    """Documents excluded from training: those whose string id has a CRC-32 of ``remainder`` modulo ``modulus``."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether a row is in the fold. A null id yields null, so that row is also excluded from training."""
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.modulus == self.remainder
        ).alias("held_out")


TOXICITY_FOLD = HoldoutFold(3, 1)
QUALITY_FOLD = HoldoutFold(5, 0)
LANGUAGE_FOLD = HoldoutFold(4, 2)
TOXIC_FROM, GOOD_FROM = 0.7, 0.3
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents outside its holdout fold."""
    return ToxicityModel.fit(
        get_labelled_texts(docs, labels.filter(~TOXICITY_FOLD.held_out()), "toxic")
    )


def build_mix_plan(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most three epochs per document."""
    return Mixer(max_epochs=3).plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_piece_tokenizer(model_path: str | None = None) -> PieceTokenizer:
    """Load the tokenizer at ``model_path``, defaulting to the 32,000-piece model in ``$TOKENIZER_DIR``."""
    return PieceTokenizer.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and verdict. Very short or repetitive texts fail regardless of learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = QualityRules.fit(
        get_labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality")
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return rules.judge(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "rule",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 13-word windows that occur in an earlier document."""
    deduped_df = SubstringDedup(width=13).cut(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return _predict_holdout(docs, TOXICITY_FOLD, model.score(), TOXIC_FROM)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using compression features."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = CompressionModel.fit(
        get_labelled_texts(docs, labels.filter(~QUALITY_FOLD.held_out()), "quality")
    )
    return _predict_holdout(docs, QUALITY_FOLD, model.score(), GOOD_FROM)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on 5-word shingles."""
    return NearDedup(percent=85).mark(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and mark the one to keep in each group."""
    marked_df = ExactDedup().mark(read_table(spark, data_dir, "documents"))
    return marked_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    allocation_df = build_mix_plan(
        read_table(spark, data_dir, "documents")
    ).allocation()
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and flag low-confidence predictions."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(
        docs.filter(~LANGUAGE_FOLD.held_out()).select(
            "text", F.col("lang").alias("label")
        )
    )
    predictions_df = docs.select(
        "doc_id", LANGUAGE_FOLD.held_out(), model.predict().alias("answer")
    )
    return predictions_df.select("doc_id", "held_out", "answer.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document, checking parity with the reference library and round-trip decoding."""
    encoded_df = load_piece_tokenizer(model_path).encode(
        read_table(spark, data_dir, "documents")
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES``. Pages that match no rule are allowed."""
    verdicts_df = UrlFilter(spark.createDataFrame(URL_RULES, RULE_SCHEMA)).judge(
        read_table(spark, data_dir, "pages")
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def _predict_holdout(
    docs: DataFrame, fold: HoldoutFold, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", fold.held_out(), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
