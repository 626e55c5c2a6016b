"""Learn decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_PRUNE_SET_STRIDE = 3

type Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more threshold conditions."""

    conditions: tuple[Condition, ...]

    def covers[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first rule matching a row, or null if none matches."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].covers(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples. The examples should be shuffled beforehand.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third. Learning stops at the
    first rule that covers fewer than ``min_support`` positives or falls below ``min_precision``. The list is empty
    unless both classes are present.
    """
    rules = []
    while is_positive.any() and not is_positive.all():
        rank_in_class = np.where(
            is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)
        )
        held_out = rank_in_class % _PRUNE_SET_STRIDE == 0
        conditions = _grow_rule(*_select_examples(examples, is_positive, ~held_out))
        if not conditions:
            break
        rule = _prune_rule(
            conditions, *_select_examples(examples, is_positive, held_out)
        )
        covered = rule.covers(examples)
        if is_positive[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        examples, is_positive = _select_examples(examples, is_positive, ~covered)
    return rules


def _select_examples(
    examples: Examples, is_positive: np.ndarray, mask: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {name: values[mask] for name, values in examples.items()}, is_positive[mask]


def _grow_rule(examples: Examples, is_positive: np.ndarray) -> list[Condition]:
    """Greedily add conditions by information gain until no negatives are covered or no condition has a positive gain."""
    conditions = []
    while not is_positive.all() and (
        best_condition := _find_best_condition(examples, is_positive)
    ):
        conditions.append(best_condition)
        examples, is_positive = _select_examples(
            examples, is_positive, best_condition.holds(examples)
        )
    return conditions


def _find_best_condition(
    examples: Examples, is_positive: np.ndarray
) -> Condition | None:
    """Find the highest-gain threshold among the midpoints of adjacent values of each feature, testing both directions."""
    best_condition, best_gain = None, 1e-9
    for name, values in examples.items():
        unique_values, value_indices = np.unique(values, return_inverse=True)
        n_rows_below = np.cumsum(np.bincount(value_indices))[:-1]
        n_positives_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
        split_counts = {
            True: (is_positive.sum() - n_positives_below, len(values) - n_rows_below),
            False: (n_positives_below, n_rows_below),
        }
        for above, (n_positives, n_rows) in split_counts.items():
            gains = n_positives * np.log2(
                np.maximum(n_positives, 1) / n_rows / is_positive.mean()
            )
            if gains.max(initial=0) > best_gain:
                split_index = gains.argmax()
                best_condition = Condition(
                    name,
                    above,
                    float(unique_values[split_index : split_index + 2].mean()),
                )
                best_gain = gains[split_index]
    return best_condition


def _prune_rule(
    conditions: list[Condition], examples: Examples, is_positive: np.ndarray
) -> Rule:
    """Return the prefix of ``conditions`` that scores best on the held-out examples, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_positive[rule.covers(examples)]
        return covered_labels.sum() - (~covered_labels).sum()

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
