"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles. A text span that contains enough of them must contain one of
the window's rarest few (its prefix), so only those are joined to the documents. Each match aligns the window with a
candidate span, which is then verified word by word. Verification compares the words themselves, never their hashes.

Windows and prefixes stay in DataFrames, so the benchmark can be any size. Documents are scanned twice: once to count
the benchmark's shingles and once to probe. Tasks emit only the few words around each shingle that passes a Bloom
filter, rather than the full text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from pastward.llm.arrays import to_list_array, offsets_from_sizes, mix64, spread
from pastward.llm.hash_filter import HashFilter
from pastward.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_batches,
    split_text_batches,
    select_text_columns,
)
from pastward.llm.words import PUNCTUATION, Words, split_words
from pastward.operators.grouping import join_lookup
from pastward.session import materialize

_SHINGLE_WORDS = 3
_FILTER_PROBES = 3
_PROBES_AT_ONCE = 1 << 16
_MOST_BROADCAST_BYTES = 1 << 25
_DOCUMENT = ("doc_id", "text_hash", "n_words")
_WINDOW_COLUMNS = "item_id string, passage binary, length int, shingles array<bigint>"
_PROBE_COLUMNS = "doc_id bigint, text_hash bigint, n_words bigint, hash bigint, place int, context binary"


def _hash_shingles(words: Words) -> np.ndarray:
    """Hash the shingle at each position for widths 1 to `_SHINGLE_WORDS`. Only very short items use smaller widths."""
    hashes = [word_hashes := words.hashes()]
    for shift in range(1, _SHINGLE_WORDS):
        hashes.append(mix64(hashes[-1]) + np.roll(word_hashes, -shift))
    return np.stack(hashes).view(np.int64)


def _build_passages(
    word_strings: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    passage_idx, positions = spread(sizes)
    return pc.binary_join(
        to_list_array(
            word_strings.take(starts[passage_idx] + positions).cast(pa.binary()),
            offsets_from_sizes(sizes),
        ),
        b" ",
    )


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's sliding windows: a `passage` of `length` words and the ordered hashes of its `shingles`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], PUNCTUATION)
            item_idx, offsets = spread(
                np.where(
                    words.counts >= size, words.counts - size + 1, words.counts > 0
                )
            )
            starts = words.bounds[item_idx] + offsets
            lengths = np.minimum(words.counts[item_idx], size)
            widths = np.minimum(lengths, _SHINGLE_WORDS)
            window_idx, positions = spread(counts := lengths - widths + 1)
            shingles = to_list_array(
                _hash_shingles(words)[
                    widths[window_idx] - 1, starts[window_idx] + positions
                ],
                offsets_from_sizes(counts),
            )
            passages = _build_passages(words.strings(), starts, lengths)
            item_ids = batch["item_id"].take(item_idx)
            yield {
                "item_id": item_ids,
                "passage": passages,
                "length": lengths,
                "shingles": shingles,
            }

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    return map_batches(items, extract_windows, _WINDOW_COLUMNS).distinct()


def _find_shingle_occurrences(
    words: Words, bloom_filter: HashFilter, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hash, document index and word position of each shingle that passes the filter, in bounded chunks."""
    shingles = _hash_shingles(words)
    for width in widths:
        candidates = np.flatnonzero(bloom_filter.passing(shingles[width - 1]))
        for chunk in np.split(
            candidates, range(_PROBES_AT_ONCE, len(candidates), _PROBES_AT_ONCE)
        ):
            doc_idx = np.searchsorted(words.bounds, chunk, side="right") - 1
            in_bounds = chunk + width <= words.bounds[doc_idx + 1]
            yield shingles[width - 1, chunk[in_bounds]], doc_idx[in_bounds], (
                chunk - words.bounds[doc_idx]
            )[in_bounds]


def _build_prefixes(
    documents: DataFrame,
    windows: DataFrame,
    widths: Sequence[int],
    min_containment: float,
) -> DataFrame:
    """Select each window's `count - needed + 1` rarest shingles, since a match can miss at most `count - needed`."""
    shingle_count = F.size("shingles").alias("count")
    shingles = windows.select(
        "passage",
        "length",
        shingle_count,
        posexplode("shingles").alias("offset", "hash"),
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        HashFilter.of(shingles, _FILTER_PROBES)
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            for hashes, _, _ in _find_shingle_occurrences(
                split_words(batch["text"], PUNCTUATION), bloom_filter.value, widths
            ):
                yield dict(
                    zip(("hash", "frequency"), np.unique(hashes, return_counts=True))
                )

    frequencies = map_batches(
        documents.select("text"), count_shingles, "hash bigint, frequency bigint"
    )
    frequencies = frequencies.groupBy("hash").agg(F.sum("frequency").alias("frequency"))
    rank = row_number().over(
        Window.partitionBy("passage").orderBy("frequency", "offset")
    )
    min_matches = greatest(ceil(min_containment * col("count") - 1e-9), lit(1))
    joined = join_lookup(
        shingles.distinct(), frequencies, ["hash"], "left", sized_by=shingles
    )
    prefixes = materialize(
        joined.withColumns({"rank": rank, "needed": min_matches}).filter(
            "rank <= count - needed + 1"
        )
    )
    bloom_filter.unpersist()
    return prefixes.drop("frequency", "rank")


def _build_probes(
    documents: DataFrame, prefixes: DataFrame, widths: Sequence[int], radius: int
) -> DataFrame:
    """Emit a placeholder row per document and a row per candidate prefix shingle.

    A candidate's `context` extends up to `radius` words on each side of the shingle's first word.
    """
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        HashFilter.of(prefixes, _FILTER_PROBES)
    )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], PUNCTUATION)
            doc_cols = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": pa.array(words.counts),
            }
            yield doc_cols | dict.fromkeys(
                ("hash", "place", "context"), pa.nulls(len(batch))
            )
            word_strings = words.strings()
            for hashes, doc_idx, positions in _find_shingle_occurrences(
                words, bloom_filter.value, widths
            ):
                starts = np.maximum(positions - radius, 0)
                ends = np.minimum(positions + radius + 1, words.counts[doc_idx])
                context = _build_passages(
                    word_strings, words.bounds[doc_idx] + starts, ends - starts
                )
                shingle_cols = {"hash": hashes, "place": positions, "context": context}
                yield {
                    name: values.take(doc_idx) for name, values in doc_cols.items()
                } | shingle_cols

    probes = materialize(
        map_batches(
            documents.withColumn("text_hash", xxhash64("text")),
            probe_batches,
            _PROBE_COLUMNS,
        )
    )
    bloom_filter.unpersist()
    return probes


def _join_passages(rows: DataFrame, passages: DataFrame, key: str) -> DataFrame:
    """Join `rows` to a materialized benchmark table, broadcasting it if small and salting hot keys otherwise."""
    size_bytes = passages.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= _MOST_BROADCAST_BYTES:
        return rows.join(broadcast(passages), key)
    return join_lookup(rows, passages, [key], sized_by=rows)


def _find_matching_spans(
    probes: DataFrame, prefixes: DataFrame, radius: int
) -> DataFrame:
    """Return the spans (`start`, `end`) in each document that match a window's `passage`."""
    candidates = _join_passages(probes.filter("hash IS NOT NULL"), prefixes, "hash")
    aligned = candidates.withColumn("start", col("place") - col("offset"))
    in_bounds = aligned.filter(
        "n_words >= length AND start >= 0 AND start + length <= n_words"
    )
    span_sql = f"slice(split(string(context), ' '), greatest(least(place, {radius}) - offset, 0) + 1, length)"
    match_sql = f"i -> slice(pair.stretch, i, {_SHINGLE_WORDS}) = slice(pair.words, i, {_SHINGLE_WORDS})"
    # Wrapping the pair in a single-element array stops Catalyst from re-splitting both texts for every shingle.
    pair_sql = (
        f"array(struct({span_sql} AS stretch, split(string(passage), ' ') AS words))"
    )
    matches = in_bounds.filter(
        f"exists({pair_sql}, pair -> size(filter(sequence(1, count), {match_sql})) >= needed)"
    )
    return matches.select(
        *_DOCUMENT, "passage", "start", (col("start") + col("length")).alias("end")
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge overlapping or adjacent spans within each document. `starts` and `ends` must be sorted."""
    for batch in batches:
        starts, ends = (batch[name].flatten().to_numpy() for name in ("starts", "ends"))
        doc_idx, positions = spread(pc.list_value_length(batch["starts"]).to_numpy())
        is_new_span = (positions == 0) | (starts > np.roll(ends, 1))
        spans = pa.StructArray.from_arrays(
            [starts[is_new_span], ends[np.roll(is_new_span, -1)]], ["start", "end"]
        )
        offsets = offsets_from_sizes(
            np.bincount(doc_idx[is_new_span], minlength=len(batch))
        )
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "spans": to_list_array(spans, offsets),
        }


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find where the items of `benchmark` (`item_id`, `text`) occur in each document.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each item is split into
    sliding windows of `window` words; a shorter item forms a single window. A window matches a span of equal length
    that has at least `min_containment` of its three-word shingles at the same positions; 1 requires an exact match.

    The result has `doc_id`, `text_hash`, `n_words`, the sorted matching `items`, the merged word `spans` they cover
    (0-based `start`, exclusive `end`) and `n_hit`, the number of words covered. Null and empty texts have no words, and
    long texts are not truncated. Duplicate rows produce one output row. An item with a null ID contributes to `spans`
    but not to `items`. Empty input returns no rows, an empty benchmark produces no hits, and other columns are ignored.
    """
    if window < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window must be positive, and min_containment above 0 and at most 1"
        )
    documents = select_text_columns(documents)
    windows = materialize(_windows(benchmark, window))
    widths = windows.agg(collect_set(least("length", lit(_SHINGLE_WORDS)))).first()[0]
    prefixes = _build_prefixes(documents, windows, widths, min_containment)
    probes = _build_probes(documents, prefixes, widths, window - 1)
    hits = _join_passages(
        _find_matching_spans(probes, prefixes, window - 1),
        windows.select("passage", "item_id"),
        "passage",
    )

    hits_and_docs = hits.unionByName(
        probes.filter("hash IS NULL").select(*_DOCUMENT), allowMissingColumns=True
    )
    spans = collect_set(when(col("start").isNotNull(), struct("start", "end")))
    hits_by_doc = hits_and_docs.groupBy(*_DOCUMENT).agg(
        array_sort(spans["start"]).alias("starts"),
        array_sort(spans["end"]).alias("ends"),
        array_sort(collect_set("item_id")).alias("items"),
    )
    base_schema = "doc_id bigint, text_hash bigint, n_words bigint, items array<string>"
    merged = map_batches(
        hits_by_doc,
        _merge_spans,
        f"{base_schema}, spans array<struct<start: bigint, end: bigint>>",
    )
    return merged.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that match a benchmark item, keeping all columns. `options` are passed to `find_contamination`."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "n_hit > 0"
    )
    excluded_keys = broadcast_if_small(
        materialize(contaminated.select("doc_id", "text_hash"))
    )
    same_text = xxhash64(documents["text"].cast("string")) == excluded_keys["text_hash"]
    return documents.join(
        excluded_keys,
        documents["doc_id"].eqNullSafe(excluded_keys["doc_id"]) & same_text,
        "left_anti",
    )
