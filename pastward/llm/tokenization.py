"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, expr, struct
from tokenizers import Tokenizer

from pastward.llm.arrays import offsets_from_sizes, spread
from pastward.llm.tasks import (
    Columns,
    map_batches,
    split_text_batches,
    select_text_columns,
    get_worker_cache,
)
from pastward.llm.words import split_words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 1 << 25
_WORDS_PER_CALL = 256
_WHITESPACE_TEST_TEXT = "It's a  test,\tof\n\nwhite space : 12 3 \r\né\v東京\fend. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Text encoder that caches token ids per word if the tokenizer drops whitespace, or else encodes whole texts."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._whole(_WHITESPACE_TEST_TEXT) == b"".join(
            map(self._whole, _WHITESPACE_TEST_TEXT.split())
        )
        # An array-backed cache uses a tenth of the memory of a dict.
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        if not self._by_word:
            encoded = [self._whole(text or "") for text in texts.to_pylist()]
            return np.frombuffer(
                b"".join(encoded), _TOKEN_ID_DTYPE
            ), offsets_from_sizes(
                [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in encoded]
            )
        words = split_words(texts, lower=False)
        dict_array = words.strings().dictionary_encode()
        encoded = self._cached(dict_array.dictionary).take(dict_array.indices)
        bounds = (
            offsets_from_sizes(pc.binary_length(encoded).to_numpy())
            // _TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.frombuffer(encoded.buffers()[2] or b"", _TOKEN_ID_DTYPE, bounds[-1]),
            bounds[words.bounds],
        )

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()

    def _cached(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct `words`. A full cache evicts its least frequently used half."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(most_used),
                self._ids.take(most_used),
                self._uses[most_used] // 2,
            )
        # Look up cached words in the batch rather than the reverse, as the batch has far fewer words to hash.
        batch_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        texts = misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        new_ids = [
            ids
            for i in range(0, len(texts), _WORDS_PER_CALL)
            for ids in self._each(texts[i : i + _WORDS_PER_CALL])
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.large_binary())])
        self._uses = np.concatenate(
            [self._uses + (batch_indices >= 0), np.ones(len(misses), np.int32)]
        )
        return self._ids.take(cache_indices)

    def _each(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        data = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
        starts = [start for start, _ in encoding.offsets]
        bounds = (
            np.searchsorted(
                starts, offsets_from_sizes([len(word) + 1 for word in words])
            )
            * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity` tokens (the last may be shorter).

    The result has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only `end_id`. Input
    rows are not deduplicated. `tokenizer_path` is a `tokenizers` library file and is read only on the driver.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (cache := get_worker_cache(tokenize_partition)).get(
            "definition"
        ) != definition.value:
            cache.update(
                definition=definition.value, encoder=_Encoder(definition.value)
            )
        for batch in split_text_batches(batches):
            ids, bounds = cache["encoder"].encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            doc_indices, piece_indices = spread(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(offsets_from_sizes(lengths) * _TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
            }

    return map_batches(
        select_text_columns(documents),
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces, which must include `ids`, into one row per sequence with the pieces' `offsets`."""
    pieces = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))")
    return pieces.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
