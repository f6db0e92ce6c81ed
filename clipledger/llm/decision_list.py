"""Decision lists of threshold rules, learned by sequential covering and applied as one Spark ``CASE`` expression.

Each rule is grown on two thirds of the examples by greedily adding the condition with the highest information gain,
then pruned on the remaining third (Cohen, 1995). Covered examples are removed and the process repeats until no rule
has a precision above 50%. A null or NaN feature never satisfies a condition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hold out every third example per class for pruning. Retry failed rules on new splits, up to ATTEMPTS total failures.
PRUNING_STEP, ATTEMPTS = 3, 3


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. An empty rule matches every row."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "TRUE"

    def covers(
        self, features: Mapping[str, np.ndarray | Column], mask: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return ``mask`` restricted to the rows that satisfy every condition."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions), mask
        )


@dataclass(frozen=True)
class DecisionList:
    """Rules for flagging rows, in the order they were learned. Each rule's string form is a SQL predicate."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        *,
        min_support: int = 3,
    ) -> "DecisionList":
        """Learn rules from boolean ``labels``. Each rule must cover at least ``min_support`` positive examples."""
        examples = _Examples(features, weights * labels, weights * ~labels)
        rng = np.random.default_rng(0)
        rules = []
        remaining = np.ones(len(labels), bool)
        failures = 0
        while failures < ATTEMPTS and (remaining & labels).sum() >= min_support:
            prune_mask = np.zeros(len(labels), bool)
            for class_mask in (remaining & labels, remaining & ~labels):
                prune_mask[
                    rng.permutation(np.flatnonzero(class_mask))[1::PRUNING_STEP]
                ] = True
            rule = examples.prune(examples.grow(remaining & ~prune_mask), prune_mask)
            covered = rule.covers(features, remaining)
            meets_precision = (
                min(examples.worth(covered), examples.worth(covered & prune_mask)) > 0
            )
            if meets_precision and (covered & labels).sum() >= min_support:
                rules.append(rule)
                remaining = remaining & ~covered
            else:
                failures += 1
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule for each row, or null if none matches."""
        clean_features = {
            name: F.nanvl(value, F.lit(None)) for name, value in features.items()
        }
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.covers(clean_features, F.lit(True)), str(rule)
            )
        return case_expr


@dataclass(frozen=True)
class _Examples:
    """Training examples, with each weight stored in ``positive`` or ``negative`` according to its label."""

    features: Mapping[str, np.ndarray]
    positive: np.ndarray
    negative: np.ndarray

    def worth(self, covered: np.ndarray) -> float:
        """Return positive minus negative weight as a fraction of covered weight, shrunk towards 0 for small samples."""
        pos_weight = self.positive[covered].sum()
        neg_weight = self.negative[covered].sum()
        return (pos_weight - neg_weight) / (pos_weight + neg_weight + 2)

    def grow(self, covered: np.ndarray) -> list[Condition]:
        conditions = []
        while self.negative[covered].any() and self.positive[covered].any():
            splits = (
                self._best_split(name, above, covered)
                for name in self.features
                for above in (True, False)
            )
            gain, condition = max(splits, key=lambda split: round(split[0], 9))
            if gain <= 1e-9:
                break
            conditions.append(condition)
            covered = covered & condition.holds(self.features)
        return conditions

    def prune(self, conditions: Sequence[Condition], prune_mask: np.ndarray) -> Rule:
        """Return the rule prefix that scores best on the held-out examples, preferring the shortest on ties."""
        prefixes = (
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        )
        return max(
            prefixes,
            key=lambda rule: self.worth(rule.covers(self.features, prune_mask)),
            default=Rule(()),
        )

    def _best_split(
        self, name: str, above: bool, covered: np.ndarray
    ) -> tuple[float, Condition | None]:
        indices = np.flatnonzero(covered & ~np.isnan(self.features[name]))
        indices = indices[np.argsort(self.features[name][indices])][
            :: -1 if above else 1
        ]
        values = self.features[name][indices]
        pos_weight = self.positive[indices].cumsum()
        split_points = np.flatnonzero(
            (values[:-1] != values[1:]) & (pos_weight[:-1] > 0)
        )
        if not len(split_points):
            return 0.0, None
        pos_weight = pos_weight[split_points]
        neg_weight = self.negative[indices].cumsum()[split_points]
        base_precision = (
            self.positive[covered].sum()
            / (self.positive + self.negative)[covered].sum()
        )
        gains = pos_weight * np.log2(
            pos_weight / (pos_weight + neg_weight) / base_precision
        )
        best = split_points[gains.argmax()]
        return gains.max(), Condition(
            name,
            above,
            _round_number_between(*sorted(values[best : best + 2].tolist())),
        )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest digits in the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )
