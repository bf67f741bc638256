"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

Each rule is grown on two thirds of the rows not covered by earlier rules, and pruned on the rest
(incremental reduced-error pruning; Fürnkranz and Widmer 1994, Cohen 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]

MAX_RULES = 16


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """Predicts ``verdict`` for rows that satisfy all of its conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Features) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Classifies each row by the first matching rule, falling back to ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        return self._case(
            features, [rule.verdict for rule in self.rules], lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        return self._case(
            features, list(map(str, self.rules)), lit(None).cast("string")
        )

    def _case(
        self, features: Mapping[str, Column], results: Sequence, default: Column
    ) -> Column:
        case = when(lit(False), default)
        for rule, result in zip(self.rules, results):
            case = case.when(rule.covers(features), result)
        return case.otherwise(default)


def fit_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_rules: int = MAX_RULES,
    min_support: int = 2,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules for the rows labelled false. Uncovered rows are predicted true.

    Training stops at the first rule that correctly classifies fewer than ``min_support`` rows, or
    whose precision is below ``min_precision`` on either all covered rows or the held-out subset.
    """
    rules, is_target = [], ~labels
    while len(rules) < max_rules and is_target.any():
        held_out = (
            np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3 == 2
        )
        conditions = _grow_rule(_rows(features, ~held_out), is_target[~held_out])
        if not conditions:
            break
        rule = _prune_rule(conditions, _rows(features, held_out), is_target[held_out])
        covered = rule.covers(features)
        eval_sets = is_target[covered], is_target[covered & held_out]
        is_precise = all(
            len(correct) and correct.mean() >= min_precision for correct in eval_sets
        )
        if is_target[covered].sum() < min_support or not is_precise:
            break
        rules.append(rule)
        features = _rows(features, ~covered)
        is_target = is_target[~covered]
    return DecisionList(tuple(rules))


def _rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions by information gain until only target rows are covered."""
    conditions = []
    while not is_target.all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_thresholds(name, values, is_target)
        ]
        if not candidates:
            break
        _, best = max(candidates, key=operator.itemgetter(0))
        conditions.append(best)
        covered = best.holds(features)
        features, is_target = _rows(features, covered), is_target[covered]
    return tuple(conditions)


def _find_best_thresholds(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return a feature's best lower and upper bounds with positive gain. Wider margins win ties."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    hits_below = np.cumsum(np.bincount(inverse, is_target))[:-1]
    candidates = []
    for above in (True, False):
        n_rows = len(values) - rows_below if above else rows_below
        n_hits = is_target.sum() - hits_below if above else hits_below
        gains = n_hits * np.log2(np.maximum(n_hits, 1) / n_rows / is_target.mean())
        best_idx = gains.argmax()
        low, high = distinct[best_idx : best_idx + 2].tolist()
        if gains[best_idx] > 0:
            score = gains[best_idx], (high - low) / values.std()
            candidates.append((score, Condition(name, above, (low + high) / 2)))
    return candidates


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best held-out accuracy, as a rule."""

    def score_rule(rule: Rule) -> int:
        correct = is_target[rule.covers(features)]
        return 2 * correct.sum() - len(correct)

    prefixes = (
        Rule(conditions[:length], False) for length in range(1, len(conditions) + 1)
    )
    return max(prefixes, key=score_rule)
