"""Finds similar shingle sets in a tile: filters candidates by bitmap signature, then verifies them on sorted arrays."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from pastward.llm.arrays import spread


def build_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap signature for each set, sized at about two bits per shingle. Each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two signatures is a lower bound on the size of the
    sets' symmetric difference.
    """
    num_bits = 64 * -(-int(sizes.max()) // 32)
    bit_positions = spread(sizes)[0] * num_bits + (
        shingles.view(np.uint64) % np.uint64(num_bits)
    ).astype(np.int64)
    signatures = np.zeros(len(sizes) * num_bits // 64, np.uint64)
    np.bitwise_xor.at(
        signatures,
        bit_positions >> 6,
        np.uint64(1) << (bit_positions & 63).astype(np.uint64),
    )
    return signatures.reshape(len(sizes), -1)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of distinct values."""
    return int(
        np.count_nonzero(
            right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left
        )
    )


def find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_count: int,
    threshold: Fraction,
    spanning_only: bool,
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of sets whose Jaccard similarity is at least `threshold`.

    The first `left_count` sets are compared with the remaining sets, or with each other if none remain. With
    `spanning_only`, pairs already in the same connected component are skipped, so a tile of near-duplicates needs
    about one exact comparison per set.
    """
    sizes = np.diff(offsets)
    signatures = build_signatures(shingles, sizes)
    components = np.arange(len(sizes))
    sets = np.split(shingles, offsets[1:-1])

    def meets_threshold(
        intersection: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            intersection * threshold.denominator
            >= (total_size - intersection) * threshold.numerator
        )

    for i in range(left_count):
        start = i + 1 if left_count == len(sizes) else left_count
        candidates = start + np.flatnonzero(components[start:] != components[i])
        total_sizes = sizes[i] + sizes[candidates]
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[i]
        ).sum(axis=1, dtype=np.int64)
        max_overlaps = np.minimum(
            (total_sizes - hamming_distances) // 2,
            np.minimum(sizes[i], sizes[candidates]),
        )
        for j in candidates[meets_threshold(max_overlaps, total_sizes)].tolist():
            if components[j] != components[i] and meets_threshold(
                overlap(sets[i], sets[j]), sizes[i] + sizes[j]
            ):
                yield i, j
                if spanning_only:
                    components[components == components[j]] = components[i]
