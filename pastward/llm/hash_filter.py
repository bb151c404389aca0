"""Size-bounded Bloom filter, built with Spark from a DataFrame of hashes and queried with NumPy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

_BITS_A_PROBE = 32
_MOST_BITS = 1 << 28
# Probe i shifts the hash right by i * _PROBE_SHIFT bits, then applies _PROBE_MASK.
_PROBE_MASK = (1 << 40) - 1
_PROBE_SHIFT = 11


@dataclass(frozen=True)
class HashFilter:
    """Bloom filter with no false negatives. Its size is capped at 32 MB, after which the false positive rate rises."""

    cells: np.ndarray
    probes: int

    @classmethod
    def of(cls, df: DataFrame, probes: int = 1) -> HashFilter:
        """Build a filter from the `hash` column of a materialized DataFrame, using one to three `probes` per hash."""
        num_cells = min(df.count() * probes * _BITS_A_PROBE, _MOST_BITS) // 64 + 1
        bit_positions = (
            shiftright("hash", probe * _PROBE_SHIFT).bitwiseAND(_PROBE_MASK)
            for probe in range(probes)
        )
        bit_positions = df.select(explode(array(*bit_positions)).alias("place"))
        cell_masks = bit_positions.groupBy(
            expr(f"int(place DIV 64 % {num_cells}) AS cell")
        )
        cell_masks = cell_masks.agg(
            expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
        ).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells, probes)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed 64-bit hashes that the filter might contain."""
        might_contain = self._is_set(hashes)
        for probe in range(1, self.probes):
            might_contain[might_contain.copy()] = self._is_set(
                hashes[might_contain] >> probe * _PROBE_SHIFT
            )
        return might_contain

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_positions = hashes & _PROBE_MASK
        return (
            self.cells[(bit_positions >> 6) % len(self.cells)] >> (bit_positions & 63)
        ) & 1 > 0
