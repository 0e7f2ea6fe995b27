"""Column-generation solver for the cutting-stock problem over a histogram of lengths.

Based on Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). A *pattern* is a
multiset of lengths that fit in one sequence. The master linear program chooses how often to use each known pattern,
and a knapsack subproblem over its dual prices finds improving patterns. Runtime depends on the capacity, not on the
corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# Lengths in descending order.
Pattern = tuple[int, ...]

_EPSILON = 1e-9
_UPDATES_PER_FLUSH = 64
_MAX_PRICING_ROUNDS = 300


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the highest-value pattern containing each length by solving a single unbounded knapsack problem.

    `lengths` must be sorted ascending. Returns parallel arrays of pattern indices and item indices into `lengths`.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    candidates = np.flatnonzero(prices > _EPSILON)
    # Break ties in favour of fewer items. This saves the short lengths, which fit anywhere.
    sizes = lengths[candidates]
    gains = prices[candidates] - _EPSILON / capacity
    for free_space, n_fitting in enumerate(
        sizes.searchsorted(np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            totals = best_value[free_space - sizes[:n_fitting]] + gains[:n_fitting]
            best = totals.argmax()
            best_value[free_space], last_item[free_space] = (
                totals[best],
                candidates[best],
            )

    patterns = items = np.arange(len(lengths))
    free_space = np.full(len(lengths), capacity)
    index_pairs = []
    while len(patterns):
        index_pairs.append((patterns, items))
        free_space = free_space - lengths[items]
        has_next = last_item[free_space] >= 0
        patterns = patterns[has_next]
        free_space = free_space[has_next]
        items = last_item[free_space]
    patterns, items = map(np.concatenate, zip(*index_pairs))
    return patterns, items


def _first_fit(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the patterns and usage counts of an initial feasible solution.

    Each pattern is filled with the longest items that fit, and is used until the demand for one of them is met.
    """
    remaining = demand.copy()
    while len(unmet_idx := np.flatnonzero(remaining > 0)):
        items = []
        free_space = capacity
        sizes = lengths[unmet_idx]
        while n_fitting := sizes.searchsorted(free_space, "right"):
            items.append(unmet_idx[n_fitting - 1])
            free_space -= sizes[n_fitting - 1]
        item_idx, counts = np.unique(items, return_counts=True)
        ratios = remaining[item_idx] / counts
        remaining[item_idx] = np.maximum(
            remaining[item_idx] - ratios.min() * counts, _EPSILON
        )
        remaining[item_idx[ratios.argmin()]] = 0
        yield np.array(items), ratios.min()


class _MasterProblem:
    """Revised simplex solver for the master linear program: minimize total pattern usage while meeting the demand.

    The basis inverse is stored as a dense matrix minus a buffer of recent rank-one updates, applied in batches.
    """

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        # Perturb the demand to avoid ties in the ratio test, which can cause cycling.
        perturbed_demand = demand + np.random.default_rng(0).uniform(
            1e-5, 1e-4, len(lengths)
        )
        basis, uses = zip(*_first_fit(lengths, perturbed_demand, capacity))
        self.basis = list(basis)
        self.uses = np.array(uses)
        self._inverse = np.linalg.inv(
            np.column_stack(
                [np.bincount(items, minlength=len(lengths)) for items in basis]
            )
        )
        self.prices = self._inverse.sum(axis=0)
        self._columns, self._rows = np.zeros((2, _UPDATES_PER_FLUSH, len(lengths)))
        self._updates = 0

    def enter(self, items: np.ndarray) -> None:
        """Pivot a pattern into the basis, choosing the leaving pattern by the minimum ratio test."""
        columns = self._columns[: self._updates]
        rows = self._rows[: self._updates]
        direction = (
            self._inverse[:, items].sum(axis=1) - rows[:, items].sum(axis=1) @ columns
        )
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[(self.uses[candidates] / direction[candidates]).argmin()]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = (self._inverse[leaving] - columns[:, leaving] @ rows) / direction[
            leaving
        ]
        self.prices = self.prices + (1 - self.prices[items].sum()) * pivot_row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.uses[leaving], self.basis[leaving] = step, items

        direction[leaving] -= 1
        self._columns[self._updates], self._rows[self._updates] = direction, pivot_row
        self._updates = (self._updates + 1) % _UPDATES_PER_FLUSH
        if not self._updates:
            self._inverse -= self._columns.T @ self._rows


def solve_relaxation(
    demand: Mapping[int, int], capacity: int, tolerance: float
) -> list[tuple[float, Pattern]]:
    """Solve the LP relaxation and return (fractional usage, pattern) pairs that meet the demand, most used first.

    Stops when total usage is provably within the relative `tolerance`, or half a sequence, of the optimum. Convergence
    is slow near the optimum, so it also stops after `_MAX_PRICING_ROUNDS` pricing rounds.
    """
    lengths = np.array(sorted(demand))
    counts = np.array([demand[length] for length in lengths.tolist()], np.float64)
    master = _MasterProblem(lengths, counts, capacity)
    lower_bound = counts @ lengths / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        patterns, items = price_patterns(lengths, master.prices, capacity)
        values = np.bincount(patterns, master.prices[items])
        lower_bound = max(lower_bound, master.uses.sum() / values.max())
        if master.uses.sum() - lower_bound <= max(lower_bound * tolerance, 0.5):
            break
        sizes = np.bincount(patterns)
        while values.max() > 1 + _EPSILON:
            master.enter(
                items[
                    patterns
                    == np.where(values > 1 + _EPSILON, (values - 1) / sizes, 0).argmax()
                ]
            )
            values = np.bincount(patterns, master.prices[items])
    patterns = (
        tuple(sorted(lengths[items].tolist(), reverse=True)) for items in master.basis
    )
    return sorted(zip(master.uses.tolist(), patterns), reverse=True)


def plan_patterns(
    demand: Mapping[int, int], capacity: int, tolerance: float = 1e-4
) -> dict[Pattern, int]:
    """Return an integer usage count per pattern that meets the `demand` for every length exactly.

    Rounds the LP relaxation down, then up where the remaining demand allows, and solves again for the residual demand.
    """
    if not all(0 < length <= capacity for length in demand):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    remaining, plan = +Counter(demand), Counter()

    def add_to_plan(pattern: Pattern, max_uses: int) -> None:
        length_counts = Counter(pattern)
        n_uses = min(
            max_uses,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
        plan[pattern] += n_uses
        remaining.subtract(
            {length: count * n_uses for length, count in length_counts.items()}
        )

    while n_remaining := remaining.total():
        lp_solution = solve_relaxation(+remaining, capacity, tolerance)
        for uses, pattern in lp_solution:
            add_to_plan(pattern, int(uses))
        for fraction, pattern in sorted(
            ((uses % 1, pattern) for uses, pattern in lp_solution), reverse=True
        ):
            add_to_plan(pattern, int(fraction > 0.01))
        if remaining.total() == n_remaining:
            add_to_plan(tuple((Counter(lp_solution[0][1]) & remaining).elements()), 1)
    return dict(+plan)
