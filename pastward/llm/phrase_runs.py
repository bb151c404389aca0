"""Split texts into runs of words that may contain a frequent phrase.

A phrase cannot be more frequent than any of its trigrams. Ending a run at a rare trigram therefore loses no occurrence
of a frequent phrase, and the resulting runs are short and highly repetitive. This is only a prefilter: words are
compared by hash, a collision can only make a run longer, and the hash counts are never reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, split, xxhash64

from pastward.llm.arrays import to_list_array, offsets_from_sizes, mix64, spread
from pastward.llm.hash_filter import HashFilter
from pastward.llm.tasks import Columns, map_batches, split_text_batches
from pastward.llm.words import Words, split_words
from pastward.session import materialize

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_SEPARATORS = b" \t"
# Placeholder for rare words, since only their total count matters. It cannot collide with a real word.
RARE_WORD_MARKER = "."

_IS_PHRASE_DELIMITER = bytes(code in _PHRASE_DELIMITERS for code in range(256))
_HASH_BITS = 40
_HASH_BUFFER_SIZE = 1 << 22
_STARTS_PER_RUN = 32
# The n-gram lengths counted in each prefilter pass. The second pass skips trigrams that contain a rare bigram.
_PHRASE_LENGTHS_BY_PASS = ((1, 2), (3,))


@dataclass(frozen=True)
class _WordBatch:
    """A tokenized batch, with each word's row index, its hash, and whether it `follows` a word in the same segment."""

    words: Words
    rows: np.ndarray
    hashes: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _WordBatch:
        texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"").to_pylist()
        data = b"\n".join([b"", *texts])
        text_offsets = offsets_from_sizes([len(text) + 1 for text in texts])
        offsets = np.append(
            np.flatnonzero(np.frombuffer(data.translate(_IS_PHRASE_DELIMITER), bool)),
            len(data),
        )
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        words = split_words(segments, _PHRASE_DELIMITERS + _WORD_SEPARATORS)
        segment_ids, positions = spread(words.counts)
        rows = (np.searchsorted(text_offsets, offsets[:-1], side="right") - 1)[
            segment_ids
        ]
        return cls(
            words,
            rows,
            words.hashes() ^ batch["seed"].to_numpy().view(np.uint64)[rows],
            positions > 0,
        )

    def screened(
        self, filters: Mapping[int, HashFilter], max_length: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `max_length`, return each position's n-gram hash and whether the n-gram may be frequent."""
        hashes = self.hashes
        is_candidate = np.ones(len(self.hashes), bool)
        ngrams = []
        for length in range(1, max_length + 1):
            if length > 1:
                hashes = mix64(hashes) + np.roll(self.hashes, 1 - length)
                is_candidate = is_candidate & np.roll(is_candidate & self.follows, -1)
            truncated_hashes = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            if length in filters:
                candidate_indices = np.flatnonzero(is_candidate)
                is_candidate[candidate_indices] = filters[length].passing(
                    truncated_hashes[candidate_indices]
                )
            ngrams.append((truncated_hashes, is_candidate))
        return ngrams


def _build_frequent_phrase_filter(
    texts: DataFrame, filters: Broadcast, lengths: Sequence[int], min_count: int
) -> HashFilter:
    """Build a hash filter for the frequent phrases of the given lengths, with no false negatives."""

    def count_hashes(buffer: list[np.ndarray]) -> Columns:
        return dict(
            zip(
                ("hash", "count"), np.unique(np.concatenate(buffer), return_counts=True)
            )
        )

    def count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in map(_WordBatch.of, split_text_batches(batches)):
            ngrams = batch.screened(filters.value, lengths[-1])[lengths[0] - 1 :]
            buffer += [hashes[is_candidate] for hashes, is_candidate in ngrams]
            if sum(map(len, buffer)) >= _HASH_BUFFER_SIZE:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    # Each task pre-aggregates its hashes, so repartition first to skip Spark's map-side aggregation.
    counts = map_batches(
        texts.drop("lang"), count_partition_ngrams, "hash bigint, count bigint"
    ).repartition("hash")
    totals = counts.groupBy("hash").agg(F.sum("count").alias("count"))
    return HashFilter.of(materialize(totals.filter(col("count") >= min_count)))


def _count_runs(
    source: pa.RecordBatch, filters: Mapping[int, HashFilter], max_words: int
) -> Columns:
    batch = _WordBatch.of(source)
    unigram_mask, bigram_mask, trigram_mask = (
        is_candidate for _, is_candidate in batch.screened(filters, 3)
    )
    # A run continues past each position that starts a frequent trigram. A frequent bigram at its end adds one word.
    bounds = np.append(np.flatnonzero(~np.roll(trigram_mask, 1)), len(trigram_mask))
    run_ids, chunk_numbers = spread(-(-np.diff(bounds) // _STARTS_PER_RUN))
    chunk_starts = bounds[run_ids] + chunk_numbers * _STARTS_PER_RUN
    run_ends = bounds[run_ids + 1]
    sizes = np.minimum(
        run_ends + bigram_mask[run_ends - 1] - chunk_starts,
        _STARTS_PER_RUN + max_words - 1,
    )

    chunk_ids, positions = spread(sizes)
    indices = chunk_starts[chunk_ids] + positions
    tokens = pa.concat_arrays(
        [batch.words.strings().cast(pa.binary()), pa.array([RARE_WORD_MARKER.encode()])]
    )
    words = to_list_array(
        tokens.take(np.where(unigram_mask[indices], indices, len(unigram_mask))),
        offsets_from_sizes(sizes),
    )
    runs = {
        "lang": source["lang"].take(batch.rows[chunk_starts]),
        "run": pc.binary_join(words, b" "),
        "starts": np.minimum(run_ends - chunk_starts, _STARTS_PER_RUN),
    }
    run_counts = (
        pa.table(runs)
        .group_by(list(runs), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return {
        **{name: run_counts[name] for name in runs},
        "count": run_counts["count_all"],
    }


def extract_run_words(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Explode each distinct `run` in `texts` (`lang`, `text`) into rows with `place`, `word` and the run's `count`.

    Every input word is among the first `starts` words of exactly one run. A rare word forms its own run and is
    replaced by `RARE_WORD_MARKER`. Each run includes enough trailing words to complete any frequent phrase of up to
    `max_words` words. Long runs are split into chunks.
    """
    texts, spark_context = (
        texts.withColumn("seed", xxhash64("lang")),
        texts.sparkSession.sparkContext,
    )
    filters = spark_context.broadcast({})
    for lengths in _PHRASE_LENGTHS_BY_PASS:
        phrase_filter = _build_frequent_phrase_filter(
            texts, filters, lengths, min_count
        )
        previous_filters = filters
        filters = spark_context.broadcast(
            previous_filters.value | dict.fromkeys(lengths, phrase_filter)
        )
        previous_filters.unpersist()

    def count_partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _count_runs(batch, filters.value, max_words)
            for batch in split_text_batches(batches)
        )

    runs = map_batches(
        texts, count_partition_runs, "lang string, run binary, starts int, count bigint"
    )
    runs = runs.groupBy("lang", "run", "starts").agg(F.sum("count").alias("count"))
    return runs.select(
        "*", posexplode(split(col("run").cast("string"), " ")).alias("place", "word")
    )
