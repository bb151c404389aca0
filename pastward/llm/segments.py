"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range [`start`, `end`) and its total score."""

    start: int
    end: int
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, ordered by position."""
    starts = np.flatnonzero(scores > 0)
    if not len(starts):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Entries: (start, end, prefix sum at start, prefix sum at end, nearest earlier entry with a lower starting sum).
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        starts.tolist(), prefix_sums[starts].tolist(), prefix_sums[starts + 1].tolist()
    ):
        end, lower_idx = start + 1, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            start, _, low, _, prev_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = prev_idx
        stack.append((start, end, low, high, lower_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in stack]
