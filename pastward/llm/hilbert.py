"""Multidimensional Hilbert curve indexing (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with `bits` bits per axis and at most 63 in total."""
    axes = [axis.astype(np.int64) for axis in coords.T]
    bit_masks = [1 << level for level in reversed(range(1, bits))]
    for mask in bit_masks:
        for i in range(len(axes)):
            is_bit_set = (axes[i] & mask) > 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axes[i]) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axes[i] ^= swap_bits
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip_bits = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        flip_bits ^= np.where(axes[-1] & mask, mask - 1, 0)
    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flip_bits) >> bit) & 1)
    return keys
