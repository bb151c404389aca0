"""Plan a bin packing from the length histogram using linear grouping (de la Vega and Lueker, 1981).

Sequences with the same piece lengths are represented as one pattern with a count, so the cost depends on the capacity
rather than on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by `count` sequences. Each run is a (piece length, repeat count) pair."""

    count: int
    runs: tuple[tuple[int, int], ...] = ()
    used: int = 0

    def extended(self, count: int, length: int, repeats: int = 1) -> Pattern:
        return Pattern(
            count, (*self.runs, (length, repeats)), self.used + length * repeats
        )


def group_lengths(
    histogram: Mapping[int, int], groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the pieces, longest first, into groups of equal cardinality and round lengths up to the group maximum.

    Returns the distinct rounded sizes and the number of pieces of each size.
    """
    lengths = np.array(sorted(histogram, reverse=True))
    ends = np.cumsum([histogram[length] for length in lengths])
    group_starts = np.arange(0, ends[-1], -(-ends[-1] // groups))
    sizes, size_indices = np.unique(
        lengths[np.searchsorted(ends, group_starts, side="right")], return_inverse=True
    )
    return sizes, np.bincount(size_indices, np.diff(group_starts, append=ends[-1]))


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, vectorized over blocks of `sizes.min()` capacities."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        candidates = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + values, -np.inf
        )
        best_value[capacities], last_item[capacities] = np.maximum(
            candidates.max(axis=1), 0
        ), candidates.argmax(axis=1)
    configuration = np.zeros(len(sizes))
    while best_value[capacity] > 0:
        configuration[last_item[capacity]] += 1
        capacity -= sizes[last_item[capacity]]
    return configuration


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration linear program using the simplex method with column generation.

    Returns the configurations as columns of counts by size, and the fractional number of sequences for each.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(100 * len(sizes)):
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-9:
            break
        direction = inverse @ entering
        ratios = np.where(
            direction > 1e-9, (inverse @ demand) / np.maximum(direction, 1e-9), np.inf
        )
        basis[:, ratios.argmin()] = entering
    return basis.astype(np.int64), np.linalg.solve(basis, demand)


def _fill_slots(
    slots: list[int], count: int, unplaced: dict[int, int], lengths: list[int]
) -> list[Pattern]:
    """Fill `count` sequences from `unplaced`, giving each slot the longest piece that fits it plus earlier slack."""
    patterns, reserved = [Pattern(count)], 0
    for slot_size in slots:
        reserved, next_patterns = reserved + slot_size, []
        for pattern in patterns:
            remaining = pattern.count
            while remaining and (
                index := bisect_right(lengths, reserved - pattern.used)
            ):
                length = lengths[index - 1]
                n_sequences = min(remaining, unplaced[length])
                next_patterns.append(pattern.extended(n_sequences, length))
                remaining, unplaced[length] = (
                    remaining - n_sequences,
                    unplaced[length] - n_sequences,
                )
                if not unplaced[length]:
                    del lengths[index - 1]
            if remaining:
                next_patterns.append(pattern._replace(count=remaining))
        patterns = next_patterns
    return [pattern for pattern in patterns if pattern.used]


def _best_fit_decreasing(
    patterns: list[Pattern], unplaced: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Place each piece, longest first, in the fullest sequence it fits, opening a new sequence if there is none."""
    by_free_space: dict[int, list[Pattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(pattern: Pattern) -> None:
        if pattern.count:
            if not by_free_space[free_space := capacity - pattern.used]:
                insort(free_spaces, free_space)
            by_free_space[free_space].append(pattern)

    for pattern in patterns:
        add_pattern(pattern)
    for length, remaining in sorted(unplaced.items(), reverse=True):
        while remaining:
            if (index := bisect_left(free_spaces, length)) == len(free_spaces):
                add_pattern(Pattern(-(-remaining // (capacity // length))))
            free_space = free_spaces[index]
            pattern = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                del free_spaces[index]
            repeats = min(free_space // length, remaining)
            n_sequences = min(pattern.count, remaining // repeats)
            add_pattern(pattern.extended(n_sequences, length, repeats))
            add_pattern(pattern._replace(count=pattern.count - n_sequences))
            remaining -= n_sequences * repeats
    return [
        pattern
        for free_space in free_spaces
        for pattern in by_free_space[free_space]
        if pattern.used
    ]


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, groups: int, large_share: float
) -> list[Pattern]:
    """Return patterns that place every piece exactly once. Pieces over `large_share` of the capacity count as large."""
    unplaced = dict(histogram)
    large_counts = {
        length: count
        for length, count in unplaced.items()
        if large_share * capacity < length < capacity
    }
    patterns = []
    if large_counts:
        sizes, demand = group_lengths(large_counts, groups)
        configurations, counts = optimise_configurations(sizes, demand, capacity)
        layouts = [
            np.repeat(sizes, column)[::-1].tolist() for column in configurations.T
        ]
        lengths = sorted(large_counts)
        for slots, count in sorted(
            zip(layouts, np.floor(counts + 1e-6).astype(np.int64).tolist()),
            reverse=True,
        ):
            if count > 0:
                slots[-1] += capacity - sum(slots)
                patterns += _fill_slots(slots, count, unplaced, lengths)
    return _best_fit_decreasing(patterns, unplaced, capacity)
