"""Split a batch of texts into words and hash them without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pastward.llm.arrays import offsets_from_sizes, mix64, spread

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `data`. Text `i` has the words from `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the UTF-8 bytes of each word."""
        buffers = [
            None,
            pa.py_buffer(offsets_from_sizes(self.ends - self.starts)),
            pa.py_buffer(self.data[self.data != _SPACE]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def heads(self, size: int) -> np.ndarray:
        """Return the first `size` bytes of each word (at most eight) as an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches and processes."""
        lengths = self.ends - self.starts
        sums = mix64(self.heads(8))
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = spread((lengths[long_word_indices] - 1) // 8)
        word_indices = long_word_indices[word_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = self._read(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(
            sums,
            word_indices,
            mix64(mix64(chunks) + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return mix64(sums + lengths.astype(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of `width` words, and the offsets that delimit each text's shingles.

        A text with fewer than `width` words has a single shingle of all its words. A text with no words has none.
        """
        hashes, counts = self.hashes(), self.counts
        shingle_counts = np.where(
            counts >= width, counts - width + 1, np.minimum(counts, 1)
        )
        text_indices, positions = spread(shingle_counts)
        shingle_starts = self.bounds[text_indices] + positions
        shingle_hashes = hashes.copy()
        for step in range(1, width):
            shingle_hashes[:-step] = (
                shingle_hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
            )
        shingle_hashes = shingle_hashes[shingle_starts]
        for i, offset in zip(
            short_indices := np.flatnonzero((counts > 0) & (counts < width)),
            offsets_from_sizes(shingle_counts)[short_indices],
        ):
            word_hashes = hashes[self.bounds[i] : self.bounds[i + 1]]
            shingle_hashes[offset] = (
                word_hashes
                * _HASH_MULTIPLIER ** np.arange(len(word_hashes), dtype=np.uint64)[::-1]
            ).sum()
        return mix64(shingle_hashes), offsets_from_sizes(shingle_counts)

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[offsets] & _BYTE_MASKS[np.minimum(sizes, 8)]


@cache
def _translation_table(separators: bytes, lower: bool) -> bytes:
    codes = bytes(range(256))
    return bytes(
        _SPACE if code in separators else code
        for code in (codes.lower() if lower else codes)
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on the bytes in `separators`, lowercasing ASCII if `lower` is set. A null text has no words."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"").to_numpy(
        zero_copy_only=False
    )
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(
            _translation_table(separators, lower)
        ),
        np.uint8,
    )
    is_word_byte = data != _SPACE
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    text_bounds = offsets_from_sizes(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds, side="right"))
