"""Bin packing for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. A linear program chooses how often to use
each pattern, and its dual prices feed a knapsack subproblem that generates improving patterns. Runtime
depends on the number of distinct sizes, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-9
_COLUMNS_PER_PRICING = 48
_DAMPING = 0.9


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that exactly meet `demand`. `sizes` must be in ascending order.

    The LP solution is rounded down, then rounded up where enough items remain, largest fraction first.
    The residual demand, less than one bin per size, is packed with first-fit decreasing.
    """
    if not len(sizes):
        return []
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, n_bins: int) -> None:
        if (
            n_bins := min(
                n_bins, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
            )
        ) > 0:
            plan.append((pattern, n_bins))
            remaining[:] -= n_bins * pattern

    patterns, solution = solve_relaxation(sizes, demand, capacity, gap)
    floored = np.floor(solution + 1e-6)
    for pattern, n_bins in zip(patterns, floored, strict=True):
        add_pattern(pattern, int(n_bins))
    for index in np.argsort(floored - solution, kind="stable"):
        if solution[index] - floored[index] >= 0.5:
            add_pattern(patterns[index], 1)
    while remaining.any():
        add_pattern(_first_fit(sizes, remaining, capacity), int(remaining.max()))
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the patterns and their fractional bin counts, whose total is within the relative optimality `gap`.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand to break ties in the ratio test, so every pivot improves the objective and cannot cycle.
    solution = basis_inv @ (
        demand * (1 + np.random.default_rng(0).uniform(1e-7, 2e-7, len(sizes)))
    )
    duals = basis_inv.sum(axis=0)
    # These duals are feasible (no pattern's value exceeds 1), so their objective value is a lower bound.
    feasible_duals = sizes / capacity
    damping = _DAMPING
    while solution.sum() > feasible_duals @ demand * (1 + gap):
        # Simplex duals oscillate. Smoothing them towards feasible duals yields better columns (Wentges, 1997).
        smoothed_duals = damping * feasible_duals + (1 - damping) * duals
        best_values, choices = _solve_knapsack(sizes, smoothed_duals, capacity)
        feasible_duals = max(
            feasible_duals, smoothed_duals / best_values[capacity], key=demand.dot
        )
        # Each pivot is a rank-one update of the basis inverse. Batch a pricing round's updates into one product.
        columns, rows = np.zeros((2, _COLUMNS_PER_PRICING, len(sizes)))
        for k, pattern in enumerate(
            _best_patterns(sizes, smoothed_duals, best_values, choices)
        ):
            if (dual_violation := duals @ pattern - 1) <= _EPSILON:
                continue
            nonzero = np.flatnonzero(pattern)
            direction = (
                basis_inv[:, nonzero] @ pattern[nonzero]
                - rows[:k, nonzero] @ pattern[nonzero] @ columns[:k]
            )
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[
                np.argmin(solution[candidates] / direction[candidates])
            ]
            step = solution[leaving] / direction[leaving]
            rows[k] = (
                basis_inv[leaving] - columns[:k, leaving] @ rows[:k]
            ) / direction[leaving]
            columns[k] = direction - (np.arange(len(sizes)) == leaving)
            solution = np.maximum(solution - step * direction, 0)
            duals = duals - dual_violation * rows[k]
            patterns[leaving], solution[leaving] = pattern, step
        basis_inv -= columns.T @ rows
        if not damping and not rows.any():
            break
        damping = _DAMPING if rows.any() else 0
    return patterns, np.maximum(basis_inv @ demand, 0)


def _solve_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack problem for every capacity up to `capacity`.

    Return the best value at each capacity and, for backtracking, the index of the size chosen (-1 if none).
    """
    best_values = np.zeros(capacity + 1)
    choices = np.full(capacity + 1, -1)
    for cap, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    ):
        if n_fitting:
            values = duals[:n_fitting] + best_values[cap - sizes[:n_fitting]]
            if values[best := values.argmax()] > 0:
                best_values[cap], choices[cap] = values[best], best
    return best_values, choices


def _best_patterns(
    sizes: np.ndarray, duals: np.ndarray, best_values: np.ndarray, choices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the highest-value patterns from one knapsack table, considering the best pattern containing each size."""
    residual_capacities = len(best_values) - 1 - sizes
    size_list = sizes.tolist()
    choice_list = choices.tolist()
    for index in np.argsort(-duals - best_values[residual_capacities], kind="stable")[
        :_COLUMNS_PER_PRICING
    ].tolist():
        items, capacity = [], len(best_values) - 1
        while index >= 0:
            items.append(index)
            capacity -= size_list[index]
            index = choice_list[capacity]
        yield np.bincount(items, minlength=len(sizes))


def _first_fit(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    pattern = np.zeros_like(sizes)
    for index in np.flatnonzero(demand)[::-1]:
        pattern[index] = min(demand[index], capacity // sizes[index])
        capacity -= pattern[index] * sizes[index]
    return pattern
