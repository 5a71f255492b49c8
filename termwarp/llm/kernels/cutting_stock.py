"""Solve the cutting-stock problem for a histogram of lengths (Gilmore and Gomory, 1961).

Time and memory depend on the bin capacity rather than the number of items. A pattern is a tuple of
the item lengths packed into one bin.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np

from termwarp.kernels.ragged import offsets

Pattern = tuple[int, ...]

# The LP has converged once its objective is within one bin or this fraction of its lower bound.
OPTIMALITY_GAP = 2e-4
# Raise an error if the LP has not converged after this many rounds per distinct length.
ROUNDS_PER_LENGTH = 50
PIVOTS_PER_ROUND = 64
_EPSILON = 1e-7


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return integer bin counts per pattern that pack exactly the items in the histogram."""
    remaining, bins = Counter(histogram), Counter()

    def allocate_bins(pattern: Pattern, max_bins: int) -> None:
        item_counts = Counter(pattern)
        num_bins = min(
            max_bins,
            *(remaining[length] // count for length, count in item_counts.items()),
        )
        remaining.subtract(
            {length: num_bins * count for length, count in item_counts.items()}
        )
        bins[pattern] += num_bins

    lp_solution = solve_lp_relaxation(histogram, capacity)
    for pattern, bin_count in lp_solution.items():
        allocate_bins(pattern, int(bin_count))
    for pattern in sorted(lp_solution, key=lambda pattern: -(lp_solution[pattern] % 1)):
        allocate_bins(pattern, 1)
    while remaining := +remaining:
        allocate_bins(
            _first_fit(sorted(remaining), remaining, capacity), max(remaining.values())
        )
    return +bins


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Return fractional bin counts per pattern that minimize the total number of bins.

    Uses column generation with the revised simplex method, keeping one basic pattern per length.
    The dual values price the lengths, and a knapsack subproblem finds the patterns whose value
    exceeds the cost of one bin.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    # Perturb the demands slightly so that the simplex method does not stall on degenerate pivots.
    demand = np.array([histogram[length] for length in lengths], float)
    demand += np.random.default_rng(0).uniform(1e-5, 1e-4, len(lengths))
    basis = list(_initial_basis(dict(zip(lengths.tolist(), demand)), capacity))
    columns = [
        np.bincount(np.searchsorted(lengths, p), minlength=len(lengths)) for p in basis
    ]
    inverse = np.linalg.inv(columns)

    lower_bound = lengths @ demand / capacity
    for _ in range(ROUNDS_PER_LENGTH * len(lengths)):
        prices = inverse.sum(axis=1)
        candidates, max_value = _price_patterns(lengths, prices, capacity)
        lower_bound = max(lower_bound, prices.clip(0) @ demand / max_value)
        if not candidates or prices @ demand - lower_bound <= max(
            OPTIMALITY_GAP * lower_bound, 1
        ):
            break
        _pivot(basis, inverse, lengths, demand, candidates)
    else:
        raise RuntimeError("the cutting-stock program has not settled")
    return {
        pattern: bin_count
        for pattern, bin_count in zip(basis, demand @ inverse)
        if bin_count > _EPSILON
    }


def _first_fit(
    lengths: list[int], remaining: Mapping[int, float], capacity: int
) -> Pattern:
    """Greedily fill one bin with the longest remaining items. ``lengths`` must be ascending."""
    pattern, end = [], len(lengths)
    while end := bisect_right(lengths, capacity, hi=end):
        end -= 1
        count = min(capacity // lengths[end], max(int(remaining[lengths[end]]), 1))
        pattern += [lengths[end]] * count
        capacity -= count * lengths[end]
    return tuple(pattern)


def _initial_basis(remaining: dict[int, float], capacity: int) -> Iterator[Pattern]:
    """Yield first-fit patterns that each exhaust one length, making the basis triangular."""
    while remaining:
        pattern = _first_fit(list(remaining), remaining, capacity)
        item_counts = Counter(pattern)
        bin_count, exhausted_length = min(
            (remaining[length] / count, length) for length, count in item_counts.items()
        )
        for length, count in item_counts.items():
            remaining[length] -= bin_count * count
        del remaining[exhausted_length]
        yield pattern


def _price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[list[Pattern], float]:
    """Return each length's best patterns with a value above 1, and the maximum pattern value.

    The optimal knapsack solutions all rely on the same few lengths and so stop improving the
    objective together. The best patterns with at most one and at most two additional items are
    therefore returned as well.
    """
    price_by_length = np.full(capacity + 1, -np.inf)
    price_by_length[[0, *lengths]] = [0, *prices]
    single_values = np.maximum.accumulate(price_by_length)
    best_lengths = np.maximum.accumulate(
        np.arange(capacity + 1) * (price_by_length == single_values)
    ).tolist()
    single_patterns = [(length,) if length else () for length in best_lengths]

    pair_values = single_values.copy()
    pair_patterns = [()]
    best_values = single_values.copy()
    best_patterns = [()]
    for size in range(1, capacity + 1):
        for values, patterns, base_values, base_patterns in (
            (pair_values, pair_patterns, single_values, single_patterns),
            (best_values, best_patterns, best_values, best_patterns),
        ):
            split_values = base_values[:size] + single_values[size:0:-1]
            best_split = int(split_values.argmax())
            values[size] = split_values[best_split]
            patterns.append(
                base_patterns[best_split] + single_patterns[size - best_split]
            )

    candidates = (
        tuple(sorted((length, *patterns[capacity - length]), reverse=True))
        for values, patterns in (
            (single_values, single_patterns),
            (pair_values, pair_patterns),
            (best_values, best_patterns),
        )
        for length in lengths[
            prices + values[capacity - lengths] > 1 + _EPSILON
        ].tolist()
    )
    return list(dict.fromkeys(candidates)), best_values[capacity]


def _pivot(
    basis: list[Pattern],
    inverse: np.ndarray,
    lengths: np.ndarray,
    demand: np.ndarray,
    candidates: list[Pattern],
) -> None:
    """Pivot the best candidates into the basis, updating the inverse in one matrix product."""
    sizes = np.array(list(map(len, candidates)))
    items = np.searchsorted(lengths, list(chain.from_iterable(candidates)))
    bounds = offsets(sizes)
    # A pattern with many items quickly exhausts one of them, so down-weight its gain per bin.
    weights = sizes**-4.0
    bin_counts = (demand @ inverse).clip(0)
    prices = inverse.sum(axis=1)
    factors, directions = np.zeros((2, PIVOTS_PER_ROUND, len(lengths)))
    for step in range(PIVOTS_PER_ROUND):
        gains = np.add.reduceat(prices[items], bounds[:-1]) - 1
        entering = ((gains > _EPSILON) * gains * weights).argmax()
        if gains[entering] <= _EPSILON:
            break
        entering_items = items[bounds[entering] : bounds[entering + 1]]
        direction = (
            inverse[entering_items].sum(axis=0)
            - factors[:step, entering_items].sum(axis=1) @ directions[:step]
        )
        limiting = np.flatnonzero(direction > _EPSILON)
        leaving = limiting[(bin_counts[limiting] / direction[limiting]).argmin()]
        pivot = direction[leaving]
        direction[leaving] -= 1
        factors[step] = (
            inverse[:, leaving] - directions[:step, leaving] @ factors[:step]
        ) / pivot
        directions[step] = direction
        bin_counts = (bin_counts - bin_counts[leaving] / pivot * direction).clip(0)
        prices -= gains[entering] * factors[step]
        basis[leaving] = candidates[entering]
    inverse -= factors[: step + 1].T @ directions[: step + 1]
