"""Pack document pieces into as few training sequences as possible.

The packing plan is computed from the length histogram alone. It assigns a position to the n-th piece of each length,
so Spark only has to rank the pieces within each length and join them to the plan. That join uses a narrow projection;
payload columns, such as token ids, are joined back at the end.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from pastward.llm.packing_plan import Pattern, plan_patterns
from pastward.llm.tasks import broadcast_if_small
from pastward.operators.skew import get_shuffle_partitions
from pastward.session import materialize

_SLICES_PER_TASK = 4
_PLAN_COLUMNS = (
    "_length",
    "_first_rank",
    "_end_rank",
    "_times",
    "_first_sequence",
    "_first_offset",
)


def _build_placements(patterns: Iterable[Pattern]) -> pa.Table:
    """Build the placement table: one row per run of each pattern, with the rank range of the pieces assigned to it."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for count, runs, _ in patterns:
        offset = 0
        for length, repeats in runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(_PLAN_COLUMNS)
        }
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's zero-based `rank` among pieces of the same length, ordered by hash.

    Full-length pieces and duplicates can dominate the corpus. To avoid skew, each length's hash range is split into
    a number of slices proportional to its share of the pieces. Ranks do not depend on the slice boundaries.
    """
    slice_size = (
        sum(histogram.values())
        / (_SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession))
        or 1
    )
    counts = [
        math.ceil(histogram.get(length, 0) / slice_size)
        for length in range(max(histogram, default=0) + 1)
    ]
    slice_counts = from_json(lit(json.dumps(counts)), "array<int>")
    piece_hash = xxhash64("doc_id", "piece")
    df = df.withColumn(
        "slice",
        floor((piece_hash / 2.0**64 + 0.5) * slice_counts[col("length").cast("int")]),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets = (
        df.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("before"))
    )
    window = Window.partitionBy("length", "slice").orderBy(
        piece_hash, "doc_id", "piece", "content"
    )
    # The offsets are small enough to broadcast: at most one row per length, plus a few per task.
    ranked = df.withColumn("place", row_number().over(window) - 1).join(
        broadcast(offsets), ["length", "slice"]
    )
    return ranked.withColumn("rank", col("before") + col("place"))


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    groups: int = 64,
    large_share: float = 1 / 6,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` and a `length` from 1 to `capacity`.

    Pieces longer than `large_share` of the capacity are rounded up within `groups` groups of equal cardinality and
    packed optimally at the rounded sizes. The slots are then filled with actual pieces, and the remaining pieces are
    added by best-fit decreasing.

    Every row is placed exactly once, including duplicates and rows with null ids, and offsets are contiguous from 0.
    Pieces of equal length are assigned in hash order, which mixes adjacent pieces and makes the result independent of
    partitioning. Other columns are preserved, but an existing `sequence_id` or `offset` is replaced. A null or
    out-of-range length raises `ValueError`. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    payload = struct(pieces["*"]).alias("whole")
    key_columns = (
        monotonically_increasing_id().alias("row"),
        xxhash64(payload).alias("content"),
    )
    keyed = materialize(
        pieces.select(*key_columns, "doc_id", "piece", "length", payload)
    )

    by_length = keyed.groupBy(when(col("length").between(1, capacity), col("length")))
    if None in (histogram := dict(by_length.count().collect())):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = pieces.sparkSession.createDataFrame(
        _build_placements(plan_patterns(histogram, capacity, groups, large_share))
    )
    join_condition = expr(
        "length = _length AND rank >= _first_rank AND rank < _end_rank"
    )
    placements = (
        _rank_within_length(keyed.drop("whole"), histogram)
        .join(broadcast(plan), join_condition)
        .selectExpr(
            "row",
            "_first_sequence + (rank - _first_rank) DIV _times AS sequence_id",
            "_first_offset + (rank - _first_rank) % _times * length AS offset",
        )
    )
    return keyed.join(broadcast_if_small(materialize(placements)), "row").select(
        "whole.*", "sequence_id", "offset"
    )
