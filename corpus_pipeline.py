"""Convert raw documents to token ids: filter toxic text, remove exact and near duplicates, mix sources, and tokenize.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return their
input columns unchanged. Each stage's docstring describes how it handles nulls, empty text, ties and duplicate rows.
Text is never truncated, extra columns pass through regardless of their names, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from clipledger.llm.cli import main
from clipledger.llm.exact import ExactDedup
from clipledger.llm.minhash import NearDedup
from clipledger.llm.queries import (
    TOXIC_FROM,
    build_mix_plan,
    load_piece_tokenizer,
    read_table,
    fit_toxicity_model,
)
from clipledger.llm.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the ``docs`` found in the ``labels`` table, and drop rows scored as toxic.

    Scores depend only on the text, so duplicate rows get the same result. Null text is treated as empty. If there
    are no labels, all rows are kept.
    """
    return docs.filter(
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).score()
        < TOXIC_FROM
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id (nulls last).

    Null text is treated as empty. Only one row is kept among ties or duplicate rows.
    """
    return ExactDedup().drop(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% similarity of 5-word shingles, keeping each cluster's smallest id (nulls last).

    Null and empty texts match nothing and are kept. Only one row is kept among duplicate rows.
    """
    return NearDedup(percent=80, shingle_words=5).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match source weights that cycle through 1, 2, 3, preserving the total word count.

    Null counts as a source, and null text has no words. Duplicate rows are sampled equally often, except that some
    get one extra copy when the target cutoff falls among them.
    """
    return build_mix_plan(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens``, and the ``parity`` and ``round_trip`` checks.

    Null or empty text yields no tokens. Duplicate rows are all encoded. Existing columns with these four names are
    overwritten.
    """
    return load_piece_tokenizer().encode(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory.

    These tables exist only for the lifetime of the application, so write the result elsewhere to keep it.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main({"tokens": run})
