"""Decision lists: ordered rules, each a conjunction of thresholds, learned by sequential covering.

Each rule is grown on two thirds of the examples by information gain and pruned on the remaining third. The
examples it covers are then removed (Cohen, "Fast Effective Rule Induction", ICML 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import all_of

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each predict the positive class. A row that matches no rule is negative."""

    rules: Sequence[Sequence[Threshold]] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the description of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule, description in zip(self.rules, self.wordings(), strict=True):
            case_expr = case_expr.when(
                all_of(condition.holds(features) for condition in rule), description
            )
        return case_expr

    def wordings(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]


def learn_decision_list(
    features: Examples,
    labels: np.ndarray,
    margin: float = 0.0,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules until the next one misses ``min_support``, or ``min_precision`` overall or on held-out examples.

    When growing a rule, negatives within ``margin`` standard deviations (of the negative class) of a threshold count
    as covered. This favours thresholds in wide gaps, reducing false positives on negatives absent from a small sample.
    """
    rules, remaining_rows = [], np.arange(len(labels))
    while labels[remaining_rows].sum() >= min_support:
        rows_by_label = remaining_rows[
            np.argsort(labels[remaining_rows], kind="stable")
        ]
        prune_rows = rows_by_label[::3]
        grow_rows = np.delete(rows_by_label, np.s_[::3])
        unpruned_rule = _grow_rule(features, labels, grow_rows, margin)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features, labels, prune_rows)
        covered_holdout, covered = _get_covered_rows(
            rule, features, prune_rows
        ), _get_covered_rows(rule, features, remaining_rows)
        meets_precision = all(
            labels[rows].sum() >= min_precision * len(rows)
            for rows in (covered_holdout, covered)
        )
        if not meets_precision or labels[covered].sum() < min_support:
            break
        rules.append(_drop_redundant_thresholds(rule))
        remaining_rows = np.setdiff1d(remaining_rows, covered)
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Examples, labels: np.ndarray, rows: np.ndarray, margin: float
) -> list[Threshold]:
    rule = []
    while labels[rows].any() and not labels[rows].all():
        candidates = [
            _find_best_split(name, values[rows], labels[rows], margin)
            for name, values in features.items()
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(condition)
        rows = _get_covered_rows([condition], features, rows)
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray, margin: float
) -> tuple[float, Threshold | None]:
    """Return the highest information gain and its threshold, chosen from the midpoints between adjacent values."""
    unique_values = np.unique(values)
    if len(unique_values) < 2:
        return 0.0, None
    splits = (unique_values[:-1] + unique_values[1:]) / 2
    positives = np.sort(values[labels])
    negatives = np.sort(values[~labels])

    def count_below_and_above(
        sorted_values: np.ndarray, tolerance: float
    ) -> np.ndarray:
        return np.stack(
            [
                sorted_values.searchsorted(splits + tolerance),
                len(sorted_values) - sorted_values.searchsorted(splits - tolerance),
            ]
        )

    true_positives = count_below_and_above(positives, 0)
    false_positives = count_below_and_above(negatives, margin * negatives.std())
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1)
        / (true_positives + false_positives)
        / labels.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, split_index], Threshold(
        feature, bool(above), float(splits[split_index])
    )


def _prune_rule(
    rule: list[Threshold], features: Examples, labels: np.ndarray, rows: np.ndarray
) -> list[Threshold]:
    """Return the shortest prefix of the rule with the best smoothed precision on ``rows``."""

    def smoothed_precision(conditions: list[Threshold]) -> float:
        covered_labels = labels[_get_covered_rows(conditions, features, rows)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )


def _drop_redundant_thresholds(rule: list[Threshold]) -> tuple[Threshold, ...]:
    """Keep only the last threshold for each feature and direction, since later ones are always tighter."""
    return tuple(
        {(condition.feature, condition.above): condition for condition in rule}.values()
    )


def _get_covered_rows(
    rule: Sequence[Threshold], features: Examples, rows: np.ndarray
) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(features)[rows]]
    return rows
