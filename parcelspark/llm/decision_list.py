"""Learn a decision list of threshold rules by sequential covering and convert it to Spark columns.

Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the
remaining third (Cohen, "Fast effective rule induction", 1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Features by name: NumPy arrays with one value per example for training, Spark columns for inference.
Statistics = Mapping[str, np.ndarray | Column]


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a feature to a threshold with ``>`` or ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features: Statistics) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Statistics) -> np.ndarray | Column:
        return reduce(
            operator.and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as a string, or null."""
    initial_expr = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, initial_expr
    )


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    min_precision: float,
    min_cover: int,
) -> list[Rule]:
    """Learn rules that identify the positive class. Examples must be in random order.

    Stop when the next rule would cover fewer than ``min_cover`` positives, or its precision would
    fall below ``min_precision`` on either all remaining examples or their held-out third.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    is_held_out = np.arange(len(is_positive)) % 3 == 2
    while conditions := _grow_rule(features, is_positive, uncovered & ~is_held_out):
        rule = _prune_rule(conditions, features, is_positive, uncovered & is_held_out)
        covered = uncovered & rule.holds(features)
        label_sets = is_positive[covered], is_positive[covered & is_held_out]
        if label_sets[0].sum() < min_cover or any(
            y.sum() < min_precision * len(y) for y in label_sets
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain while the gain is positive."""
    conditions = []
    while is_positive[covered].any():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_splits(
                name, values[covered], is_positive[covered]
            )
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple]:
    """Return ``(gain, margin, condition)`` for the best threshold in each direction.

    Thresholds are midpoints between adjacent distinct values. The margin breaks ties in gain,
    since a threshold in a wider gap is more robust.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    n_below, n_positive_below = (
        np.bincount(inverse, w).cumsum()[:-1] for w in (None, is_positive)
    )
    counts_by_direction = {
        False: (n_below, n_positive_below),
        True: (len(values) - n_below, is_positive.sum() - n_positive_below),
    }
    candidates = []
    for is_above, (n_covered, n_positive) in counts_by_direction.items():
        gains = n_positive * np.log(
            np.maximum(n_positive, 1) / n_covered / is_positive.mean()
        )
        low, high = distinct[gains.argmax() :][:2]
        condition = Condition(name, is_above, float(low + high) / 2)
        candidates.append((gains.max(), (high - low) / values.std(), condition))
    return candidates


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    is_held_out: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of conditions that maximises held-out true minus false positives."""
    if not is_positive[is_held_out].any():
        return Rule(tuple(conditions))

    def score_rule(rule: Rule) -> int:
        labels = is_positive[is_held_out & rule.holds(features)]
        return 2 * labels.sum() - len(labels)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
