"""Train the redemption model incrementally, one batch at a time, without reprocessing earlier receipts.

The initial fit and earlier batches are summarised as a Gaussian posterior over the weights (a mean and a precision).
Each batch uses it as the prior and updates the mean with Newton steps (the Laplace approximation; Chapelle, Manavoglu
and Rosales, 2014). High-precision weights change little, while those of a new merchant or coupon adapt immediately.
Each step is one Spark job over the packed batch and returns at most two values per bucket.
"""

import logging
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.model import logistic
from clipledger.model.batches import PackedBatch
from clipledger.model.evidence import TermSums
from clipledger.model.logistic import TERMS, PosteriorPrecision, RedemptionModel

log = logging.getLogger(__name__)

# Prior precisions: a weak prior on the numeric terms, and an assumption that one id shifts the odds only mildly.
TERM_PRECISION = 1.0
BUCKET_PRECISION = 3.0

# Weights have converged when the remaining step is below TOLERANCE posterior standard deviations. A batch that
# has not converged after PATIENCE iterations keeps its best weights so far and is reported as not converged.
TOLERANCE = 0.1
PATIENCE = 50

# Update the ids shared by the most receipts first, so that rarer ids fit the residual.
ID_UPDATE_ORDER = ("merchant_id", "coupon_id", "user_id")


@dataclass(frozen=True, eq=False)
class Belief:
    """A Gaussian posterior over the weights of ``model``, and whether the last batch update ``converged``."""

    model: RedemptionModel
    converged: bool = True

    @classmethod
    def around(cls, model: RedemptionModel) -> "Belief":
        """Create a posterior from the weights and precision of ``model``."""
        if model.evidence() is None:
            raise ValueError(
                "the model was saved with no evidence, so any batch would overrule it; fit it again"
            )
        return cls(model)

    def faded(self, decay_factor: float) -> "Belief":
        """Return a posterior with the same weights and the accumulated precision scaled by ``decay_factor``."""
        return Belief(
            self.model.backed_by(
                PosteriorPrecision(
                    *(decay_factor * part for part in self.model.evidence())
                )
            )
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add the predicted ``probability``, plus the id buckets and ``id_effect`` that ``learn`` requires."""
        encoding = self.model.settings.encoding
        weights = logistic.bucket_arrays_to_table(
            features.sparkSession, weight=self.model.bucket_weights
        )
        df = encoding.with_buckets(features).withColumn("id_effect", F.lit(0.0))
        for column in encoding.id_columns:
            df = logistic.add_id_effect(df, weights, F.col(f"{column}_bucket"))
        return df.withColumn(
            "probability", logistic.probability(self.model.term_weights)
        )

    def learn(self, scored: DataFrame) -> "Belief":
        """Return the posterior updated with a materialized batch of labelled rows scored by this instance."""
        with closing(PackedBatch(scored, self.model.settings.encoding)) as batch:
            return self._learn(batch)

    def _learn(self, batch: PackedBatch) -> "Belief":
        model, prior = self.model, self.model.evidence()
        term_weights, sums, converged = self._learn_terms(batch)
        if not sums.rows:
            return self
        weights = model.bucket_weights
        precision = prior.buckets
        deltas = {}
        for column in sorted(
            model.settings.encoding.id_columns, key=ID_UPDATE_ORDER.index
        ):
            delta, curvature, column_converged = self._learn_buckets(
                batch, column, term_weights, deltas, precision
            )
            weights = weights + delta
            precision = precision + curvature
            converged = converged and column_converged
            deltas[column] = delta
        if not converged:
            log.warning(
                "learning from %d receipts did not converge in %d passes",
                sums.rows,
                PATIENCE,
            )
        counts = {
            "rows": model.rows + sums.rows,
            "positives": model.positives + sums.positives,
        }
        updated_model = replace(
            model, bucket_weights=weights, term_weights=term_weights, **counts
        )
        return Belief(
            updated_model.backed_by(
                PosteriorPrecision(prior.terms + sums.curvature, precision)
            ),
            converged,
        )

    @np.errstate(over="ignore", invalid="ignore")
    def _learn_terms(self, batch: PackedBatch) -> tuple[np.ndarray, TermSums, bool]:
        """Fit the term weights by Newton's method, halving any step that overflows or fails to reduce the objective."""
        initial = self.model.term_weights
        prior = TERM_PRECISION * np.eye(len(TERMS)) + self.model.evidence().terms

        def objective(delta: np.ndarray, sums: TermSums) -> float:
            return sums.loss + delta @ prior @ delta / 2

        delta, sums, damping = np.zeros(len(TERMS)), batch.term_sums(initial), 1.0
        for _ in range(PATIENCE):
            precision = prior + sums.curvature
            step = -_solve(precision, sums.gradient + prior @ delta, sums.measurable)
            if step @ precision @ step < TOLERANCE**2:
                return initial + delta, sums, True
            candidate_delta = delta + damping * step
            candidate_sums = batch.term_sums(initial + candidate_delta)
            if objective(candidate_delta, candidate_sums) < objective(delta, sums):
                delta, sums, damping = (
                    candidate_delta,
                    candidate_sums,
                    min(2 * damping, 1.0),
                )
            else:
                damping /= 2
        return initial + delta, sums, False

    def _learn_buckets(
        self,
        batch: PackedBatch,
        column: str,
        term_weights: np.ndarray,
        previous_deltas: dict[str, np.ndarray],
        precision: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, bool]:
        """Fit the bucket weights of one id column by Newton's method, given their accumulated ``precision``.

        Returns the weight deltas, the curvature and a convergence flag.

        The logistic curvature changes by a factor of at most ``exp(update)``, so an update of ``log(1 + step)`` never
        overshoots. The remaining distance is at most ``step**2 / (1 + step)``, so checking it needs no extra pass.
        """
        prior = BUCKET_PRECISION + precision
        delta = np.zeros_like(precision)
        offset = None
        for _ in range(PATIENCE):
            gradient, curvature = batch.bucket_sums(
                column, term_weights, previous_deltas | {column: delta}
            )
            offset = (
                self._shared_error(gradient, curvature) if offset is None else offset
            )
            step = (offset - gradient - prior * delta) / (prior + curvature)
            delta = delta + np.sign(step) * np.log1p(np.abs(step))
            if (
                step**2 / (1 + np.abs(step)) * np.sqrt(prior + curvature)
            ).max() < TOLERANCE:
                return delta, curvature, True
        return delta, curvature, False

    def _shared_error(self, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Estimate the part of each bucket's gradient caused by a bias common to all previously seen buckets.

        The intercept leaves this residual because earlier receipts constrain it. The same receipts are evidence
        against shifting the bucket weights instead, so it is excluded from their update.
        """
        precision = self.model.evidence().buckets
        confidence = precision / (BUCKET_PRECISION + precision)
        return (
            confidence
            * curvature
            * (confidence @ gradient)
            / (confidence @ curvature + BUCKET_PRECISION)
        )


def _solve(
    precision: np.ndarray, gradient: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Solve for the terms in ``free_mask``, using diagonal preconditioning so large-scale terms do not dominate."""
    scale = free_mask / np.sqrt(np.diag(precision))
    return (
        np.linalg.lstsq(precision * np.outer(scale, scale), gradient * scale)[0] * scale
    )
