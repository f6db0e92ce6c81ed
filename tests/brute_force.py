"""Naive reference implementations of hashing, model fitting and ranking that share no code with the library."""

from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np

ID_PREFIXES = {
    "user_id": "User_id=",
    "merchant_id": "Merchant_id=",
    "coupon_id": "Coupon_id=",
}
FEATURE_DEFAULTS = {
    "discount_rate_f": 0.0,
    "is_manjian": 0.0,
    "manjian_threshold": 0.0,
    "manjian_reduction": 0.0,
    "distance_f": -1.0,
    "recv_day": 0.0,
    "recv_dow": 0.0,
}
NUM_BUCKETS = 262_144


@cache
def murmur3(text, seed=42):
    """Return the MurmurHash3 (x86, 32-bit) of the UTF-8 text as a signed integer."""

    def rotate_left(word, bits):
        return (word << bits | word >> (32 - bits)) % 2**32

    data, state = text.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 % 2**32, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def hash_bucket(column, value, width=NUM_BUCKETS):
    return murmur3(ID_PREFIXES[column] + value) % width


def vector(row, ids=tuple(ID_PREFIXES), width=NUM_BUCKETS):
    """Return a row's sparse feature vector as a dict of non-zero values, sorted by index."""
    features = Counter(
        hash_bucket(column, row[column], width)
        for column in ids
        if row[column] is not None
    )
    for offset, (name, default) in enumerate(FEATURE_DEFAULTS.items()):
        features[width + offset] = default if row[name] is None else row[name]
    return {index: float(value) for index, value in sorted(features.items()) if value}


def auc(scores, labels):
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels) == 1
    positives = scores[labels]
    negatives = np.sort(scores[~labels])
    if not len(positives) or not len(negatives):
        return None
    doubled_concordant = np.searchsorted(
        negatives, positives, "left"
    ) + np.searchsorted(negatives, positives, "right")
    return float(doubled_concordant.sum() / (2 * len(positives) * len(negatives)))


def get_labels(rows):
    return np.array([row["label"] for row in rows])


class DesignMatrix:
    """A sparse feature matrix with the intercept as its last column."""

    def __init__(self, rows, ids=tuple(ID_PREFIXES), width=NUM_BUCKETS):
        self.height = len(rows)
        self.width = width + len(FEATURE_DEFAULTS) + 1
        vectors = (vector(row, ids, width) | {self.width - 1: 1.0} for row in rows)
        triplets = [
            (i, j, value)
            for i, features in enumerate(vectors)
            for j, value in features.items()
        ]
        self.rows, self.columns, self.entries = map(
            np.array, zip(*triplets, strict=True)
        )

    def times(self, weights):
        return np.bincount(self.rows, self.entries * weights[self.columns], self.height)

    def column_means(self, row_weights, power=1):
        return (
            np.bincount(
                self.columns, self.entries**power * row_weights[self.rows], self.width
            )
            / self.height
        )

    def variances(self):
        ones = np.ones(self.height)
        return (
            (self.column_means(ones, 2) - self.column_means(ones) ** 2)
            * self.height
            / (self.height - 1)
        )

    def probabilities(self, weights):
        return (1 + np.tanh(self.times(weights) / 2)) / 2

    def objective(self, weights, labels, penalty):
        margins = self.times(weights)
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalty / 2 * self.variances() @ weights**2
        )


@dataclass
class ReferenceModel:
    """The weights that minimize the regularized logistic loss, with the intercept last."""

    weights: np.ndarray
    ids: tuple
    width: int

    def probabilities(self, rows):
        return DesignMatrix(rows, self.ids, self.width).probabilities(self.weights)


def fit(rows, penalty=0.01, ids=tuple(ID_PREFIXES), width=NUM_BUCKETS):
    """Fit a logistic regression to convergence using Newton's method with conjugate gradients."""
    design = DesignMatrix(rows, ids, width)
    labels = get_labels(rows)
    model = ReferenceModel(np.zeros(design.width), ids, width)
    active_columns, design.columns = np.unique(design.columns, return_inverse=True)
    design.width = len(active_columns)
    ridge = penalty * design.variances()
    trainable_mask = np.append(ridge[:-1] > 1e-15, True)
    weights = np.zeros(design.width)
    for _ in range(100):
        probabilities = design.probabilities(weights)
        gradient = trainable_mask * (
            design.column_means(probabilities - labels) + ridge * weights
        )
        step = _newton_step(
            design, probabilities * (1 - probabilities), ridge, trainable_mask, gradient
        )
        if -gradient @ step < 1e-16:
            model.weights[active_columns] = weights + step
            return model
        while (
            design.objective(weights + step, labels, penalty)
            > design.objective(weights, labels, penalty) + 1e-13
        ):
            step /= 2
        weights = weights + step
    raise AssertionError("Newton's method did not converge")


def _newton_step(design, hessian_weights, ridge, trainable_mask, gradient):
    preconditioner = design.column_means(hessian_weights, 2) + ridge
    step, residual = np.zeros(design.width), -gradient
    direction = residual / preconditioner
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 1e-10 * initial_sq_norm:
        hessian_product = trainable_mask * (
            design.column_means(hessian_weights * design.times(direction))
            + ridge * direction
        )
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        sq_norm, prev_sq_norm = residual @ (residual / preconditioner), sq_norm
        direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
    return step
