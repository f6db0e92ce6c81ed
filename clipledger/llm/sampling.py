"""Bounded, deterministic sampling of labelled texts for training the classifiers."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.llm.rows import utf8_bytes_or_empty, column
from clipledger.llm.scratch import materialize

MAX_CLASSES = 1000

# Oversample to twice each label's quota plus this margin, so sampling variance and approximate counts don't underfill it.
SPARE_DRAWS = 50


@dataclass(frozen=True)
class Sample:
    """A materialized sample whose ``rows`` hold a ``label``, the full UTF-8 ``text`` and a random sort key ``draw``.

    ``weights`` maps each sampled label to the weight that restores its proportion in the corpus.
    """

    rows: DataFrame
    weights: Mapping[Hashable, float]

    def gather(
        self, value: Column | str = "text"
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Collect each example's ``value``, label and weight, in an order that is independent of partitioning."""
        rows = sorted(
            self.rows.select("draw", "label", value).collect(), key=lambda row: row[:2]
        )
        labels = [row[1] for row in rows]
        return (
            [row[2] for row in rows],
            np.array(labels),
            np.array([self.weights[label] for label in labels]),
        )


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    max_labels: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document ``text`` and ``label`` for at most ``max_labels`` ids sampled from ``labels``.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the texts. Null ids, null labels
    and ids with conflicting labels are dropped.
    """
    non_null_df = labels.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    ).dropna()
    candidates_df = non_null_df.filter(
        _hash_to_unit_interval("id")
        * (non_null_df.agg(F.approx_count_distinct("id")).first()[0])
        < 2 * max_labels
    )
    consistent_df = (
        candidates_df.groupBy("id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )
    sampled_df = materialize(
        consistent_df.orderBy(_hash_to_unit_interval("id"), "id").limit(max_labels),
        "labels",
    )
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return texts_df.join(F.broadcast(sampled_df), "id").drop("id")


def draw_sample(labelled_df: DataFrame, max_examples: int, max_bytes: int) -> Sample:
    """Draw a sample of distinct ``text`` values stratified by ``label``, splitting both limits evenly across labels.

    Each label's texts are taken in ``draw`` order until its quota is reached, regardless of how often they occur.
    Null labels, null or empty texts, and texts larger than a quarter of the label's byte quota are dropped.
    """
    df = labelled_df.filter(F.col("label").isNotNull()).select(
        "label", utf8_bytes_or_empty("text").alias("text")
    )
    label_counts = dict(df.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"a classifier takes at most {MAX_CLASSES} different labels")
    example_quota, byte_quota = (
        limit // max(len(label_counts), 1) for limit in (max_examples, max_bytes)
    )
    eligible_df = df.filter(F.length("text").between(1, byte_quota // 4)).withColumn(
        "draw", _hash_to_unit_interval("text")
    )
    distinct_counts = (
        eligible_df.groupBy("label").agg(F.approx_count_distinct("draw")).collect()
    )
    fractions = {
        label: min(1.0, (2 * example_quota + SPARE_DRAWS) / count)
        for label, count in distinct_counts
    }
    candidates_df = materialize(
        eligible_df.filter(_is_sampled(fractions)).distinct(), "sample"
    )

    sampled_counts = dict.fromkeys(label_counts, 0)
    sampled_bytes = dict.fromkeys(label_counts, 0)
    for draw, length, label in sorted(
        candidates_df.select("draw", F.length("text"), "label").collect()
    ):
        if (
            draw < fractions[label]
            and sampled_counts[label] < example_quota
            and sampled_bytes[label] + length <= byte_quota
        ):
            sampled_counts[label], sampled_bytes[label] = (
                sampled_counts[label] + 1,
                sampled_bytes[label] + length,
            )
        else:
            fractions[label] = min(fractions[label], draw)
    fractions = {
        label: fraction
        for label, fraction in fractions.items()
        if sampled_counts[label]
    }
    population = sum(
        sampled_counts[label] / fraction for label, fraction in fractions.items()
    )
    weights = {
        label: sum(sampled_counts.values()) / population / fraction
        for label, fraction in fractions.items()
    }
    return Sample(candidates_df.filter(_is_sampled(fractions)), weights)


def _hash_to_unit_interval(name: str) -> Column:
    """Hash a column's value to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(name), 11) / 2**53


def _is_sampled(fractions: Mapping[Hashable, float]) -> Column:
    if not fractions:
        return F.lit(False)
    return (
        F.col("draw")
        < F.map_from_arrays(F.lit(list(fractions)), F.lit(list(fractions.values())))[
            F.col("label")
        ]
    )
