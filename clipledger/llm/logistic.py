"""Regularized logistic regression on a bounded sample, used as the final stage of the text classifiers."""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseRows":
        """Build a sparse matrix from a dense two-dimensional array."""
        return cls(*dense.nonzero(), dense[dense != 0], dense.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    weights: np.ndarray,
    *,
    l1: np.ndarray | float = 0.0,
    l2: np.ndarray | float,
    steps: int = 600,
) -> np.ndarray:
    """Fit coefficients by minimizing weighted log loss with an elastic-net penalty, which may vary per feature.

    Uses accelerated proximal gradient descent. Step sizes are derived from a curvature bound estimated by power
    iteration, so there is no learning rate to tune.
    """
    features_t = features.transposed()
    scales = features_t._replace(values=features.values**2).times(weights) + 1e-12
    eigenvector = np.linspace(1, 2, len(scales))
    curvature = 1.0
    for _ in range(20):
        eigenvector = (
            features_t.times(weights * features.times(eigenvector / curvature)) / scales
        )
        curvature = max(np.linalg.norm(eigenvector), 1.0)
    step_sizes = 1 / (curvature * scales / 4 + l2)

    coefficients = lookahead = np.zeros(len(scales))
    for step in range(steps):
        gradient = (
            features_t.times(weights * (sigmoid(features.times(lookahead)) - targets))
            + l2 * lookahead
        )
        updated = lookahead - step_sizes * gradient
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * l1, 0
        )
        coefficients, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - coefficients
        )
    return coefficients
