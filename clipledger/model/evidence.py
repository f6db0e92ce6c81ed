"""The gradient and Hessian of the model's loss. The Hessian measures how tightly the data constrains each weight."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.model import logistic
from clipledger.model.features import NUMERIC_FEATURES, is_redeemed
from clipledger.model.logistic import TERMS, PosteriorPrecision, RedemptionModel
from clipledger.model.vectors import nonzero_entries, nonzero_positions
from clipledger.operators.skew import row_weight
from clipledger.session import run_concurrently


class TermSums(NamedTuple):
    """The total loss over a set of rows, with its gradient and Hessian with respect to the ``TERMS`` weights."""

    rows: int
    positives: int
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    measurable: np.ndarray

    @classmethod
    def of(
        cls,
        num_rows: int,
        positives: int,
        loss: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> "TermSums":
        """Build a ``TermSums``, zeroing the gradient and Hessian entries of terms that overflowed."""
        is_finite = np.isfinite(gradient) & np.isfinite(np.diag(hessian))
        hessian = np.where(np.outer(is_finite, is_finite), hessian, 0)
        return cls(
            num_rows,
            positives,
            loss,
            np.where(is_finite, gradient, 0),
            hessian,
            is_finite,
        )


def log_loss(term_weights: np.ndarray) -> Column:
    """Return the logistic loss of a scored row for the given ``TERMS`` weights, in a form that avoids overflow."""
    neg_margin = logistic.margin(term_weights) * (1 - 2 * F.col("label"))
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))


def term_sums(df: DataFrame, term_weights: np.ndarray) -> TermSums:
    """Compute the loss, gradient and Hessian in one pass over rows that have an ``id_effect``.

    As in fitting, a term whose sums overflow is not ``measurable``.
    """
    terms = (*NUMERIC_FEATURES, "1")
    gradient_sql = ", ".join(f"sum(error * {term})" for term in terms)
    hessian_sql = ", ".join(
        f"sum(variance * {left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    sums = [
        F.sum(log_loss(term_weights)),
        F.expr(f"array({gradient_sql})"),
        F.expr(f"array({hessian_sql})"),
    ]
    totals = (
        _with_errors(df, term_weights)
        .agg(F.count("*"), F.count_if(is_redeemed()), *sums)
        .first()
    )
    num_rows, positives, loss, gradient, hessian_entries = totals
    hessian = np.zeros((len(TERMS), len(TERMS)))
    upper = np.triu_indices(len(TERMS))
    hessian[upper] = hessian.T[upper] = np.array(hessian_entries, float)
    return TermSums.of(
        num_rows, positives, loss or 0.0, np.array(gradient, float), hessian
    )


def bucket_sums(
    df: DataFrame, bucket: Column, term_weights: np.ndarray, num_ids: Column | int = 1
) -> DataFrame:
    """Compute the ``gradient`` and ``curvature`` per bucket. ``num_ids`` is how many of a row's ids hash to it."""
    return (
        _with_errors(df.filter(bucket.isNotNull()), term_weights)
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.sum(F.col("error") * num_ids).alias("gradient"),
            F.sum(F.col("variance") * num_ids * num_ids).alias("curvature"),
        )
    )


def evidence_of(model: RedemptionModel, examples: DataFrame) -> PosteriorPrecision:
    """Compute the Hessian of the loss over the materialized ``examples`` at the weights of ``model``."""
    df = model.with_id_effect(examples, "vector")
    encoding = model.settings.encoding
    entries = F.arrays_zip(nonzero_positions("vector"), nonzero_entries("vector"))
    hashed = df.select("*", F.inline(entries).alias("position", "ids"))
    hashed = hashed.filter(F.col("position") < encoding.id_positions)
    per_bucket = bucket_sums(
        hashed, F.col("position"), model.term_weights, F.col("ids")
    )
    return PosteriorPrecision(
        *run_concurrently(
            examples.sparkSession,
            lambda: term_sums(df, model.term_weights).curvature,
            lambda: logistic.bucket_table_to_arrays(per_bucket, encoding)["curvature"],
        )
    )


def _with_errors(df: DataFrame, term_weights: np.ndarray) -> DataFrame:
    probability = F.col("probability")
    weight = row_weight(df)
    errors = {
        "error": weight * (probability - F.col("label")),
        "variance": weight * probability * (1 - probability),
    }
    return df.withColumn("probability", logistic.probability(term_weights)).withColumns(
        errors
    )
