"""Learn ordered threshold rules by sequential covering with reduced-error pruning (Cohen, ICML 1995).

Each rule is grown on two thirds of the examples until it covers no good example, then pruned on the
other third. The examples it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, statistics: Mapping) -> object:
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects a row if all conditions hold. `bad` and `good` count the examples it covers that no earlier rule does."""

    conditions: tuple[Condition, ...]
    bad: int = 0
    good: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 2,
    max_attempts: int = 3,
) -> list[Rule]:
    """Learn rules for the bad examples until `max_attempts` consecutive splits fail the precision or support check."""
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    remaining = np.ones(len(is_bad), bool)
    min_bad = max(min_support, is_bad.sum() // 500)
    while failures < max_attempts and (remaining & is_bad).sum() >= min_bad:
        prune_mask = np.zeros_like(remaining)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[
                rng.permutation(np.flatnonzero(remaining & class_mask))[1::3]
            ] = True
        conditions = _prune_rule(
            _grow_rule(examples, is_bad, remaining & ~prune_mask),
            examples,
            is_bad,
            prune_mask,
        )
        covered = _coverage_mask(conditions, examples, remaining)
        labels = [is_bad[covered], is_bad[covered & prune_mask]]
        if (
            conditions
            and labels[0].sum() >= min_bad
            and all(len(y) and y.mean() >= min_precision for y in labels)
        ):
            rules.append(
                Rule(conditions, int(labels[0].sum()), int((~labels[0]).sum()))
            )
            remaining, failures = remaining & ~covered, 0
        else:
            failures += 1
    return rules


def _coverage_mask(
    conditions: tuple[Condition, ...], examples: Examples, subset_mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [subset_mask, *(condition.holds(examples) for condition in conditions)]
    )


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    conditions = ()
    while is_bad[covered].any() and not is_bad[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], is_bad[covered])
            for name, values in examples.items()
            for above in (True, False)
        ]
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions, covered = (*conditions, condition), covered & condition.holds(
            examples
        )
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[tuple, Condition | None]:
    """Return ((gain, relative gap between adjacent values), condition) for the split with the highest FOIL gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    cum_bad = np.cumsum(is_bad[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (cum_bad[:-1] > 0))
    if not len(splits):
        return (0, 0), None
    gains = cum_bad[splits] * np.log2(cum_bad[splits] / (splits + 1) / is_bad.mean())
    low, high = sorted(values[splits[gains.argmax()] :][:2].tolist())
    return (gains.max(), (high - low) / (abs(high) + abs(low))), Condition(
        name, above, _round_between(low, high)
    )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the range, falling back to `low`."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded
            if abs(value - (low + high) / 2) < (high - low) / 4 < high - value
        ),
        low,
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    examples: Examples,
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule that maximises bad minus good examples covered in the pruning set."""

    def score_prefix(length: int) -> int:
        covered_labels = is_bad[
            _coverage_mask(conditions[:length], examples, prune_mask)
        ]
        return covered_labels.sum() - (~covered_labels).sum()

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
