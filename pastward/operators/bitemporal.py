"""Builds a bitemporal history that tracks both business time and system time for each version.

An arriving event is ordered by business time among the earlier arrivals for its key. It is valid until its successor
starts, and it closes its predecessor's validity interval. Each of these produces an output row, which stays current
until the next row for the same event supersedes it. The result therefore has at most two rows per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from pastward.functions.arithmetic import shift_right
from pastward.operators.constraints import filter_valid_events
from pastward.operators.history import alias_to_history_columns
from pastward.operators.timeline import (
    lead_value,
    last_non_null,
    row_number,
    running_max,
    running_min,
    scan,
    total,
)
from pastward.operators.variants import business_time
from pastward.session import materialize
from pastward.spec import DELETE, TableSpec

_DIGIT_BITS = 3
_RADIX = 1 << _DIGIT_BITS


def _neighbours_on_arrival(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each event's predecessor and successor in business time among the events that arrived before it.

    Each event's rank (`_place`) is treated as an octal number. Two ranks share a prefix and then differ, so they
    fall in different sub-blocks of exactly one block. Scanning each block in arrival order gives every event its
    nearest neighbour so far in the lower and in the higher sub-blocks. This needs one row per event and digit
    and avoids comparing all pairs.
    """
    shifts = sequence(lit(0), length(F.bin(col("_places") - 1)) - 1, lit(_DIGIT_BITS))
    leading_digits = shift_right("_place", "_shift")
    block_rows = (
        ranked.filter(col("_places") > 1)
        .select(*keys, "seq", "valid_from", "_place", explode(shifts).alias("_shift"))
        .withColumns(
            {
                "_block": shiftright(leading_digits, _DIGIT_BITS),
                "_digit": leading_digits % _RADIX,
            }
        )
    )
    digit = col("_digit").cast("int")
    predecessors = {
        f"_below_{d}": running_max(when(digit < d, col("_place")))
        for d in range(1, _RADIX)
    }
    successors = {
        f"_above_{d}": running_min(when(digit > d, col("valid_from")))
        for d in range(_RADIX - 1)
    }
    candidates = scan(
        block_rows, [*keys, "_shift", "_block"], ["seq"], **predecessors, **successors
    )
    return candidates.groupBy(*keys, "_place").agg(
        F.max(get(array(*predecessors), digit - 1)).alias("_predecessor"),
        F.min(get(array(*successors), digit)).alias("valid_to"),
    )


def bitemporal_history(
    events: DataFrame, spec: TableSpec, time_column: str
) -> DataFrame:
    """Return each version with its business-time validity interval and the `seq` range in which that was current.

    Business time comes from `time_column`. `valid_to` and `known_to_seq` are exclusive, and null for open intervals.
    """
    valid_events = filter_valid_events(events, spec).select(
        "seq", "op", *spec.names, business_time(time_column).alias("valid_from")
    )
    ranked = scan(
        valid_events,
        spec.key,
        ["valid_from", "seq"],
        _place=row_number(),
        _places=total(lit(1)),
    )
    ranked = materialize(ranked.withColumn("_place", col("_place") - 1))
    event_key = [*spec.key, "_place"]
    with_neighbours = materialize(
        ranked.join(_neighbours_on_arrival(ranked, spec.key), event_key, "left")
    )

    payload = struct("op", "seq", *spec.non_key, "valid_from").alias("_described")
    initial_versions = with_neighbours.select(*event_key, "seq", "valid_to", payload)
    predecessor_updates = with_neighbours.filter(
        col("_predecessor").isNotNull()
    ).select(
        *spec.key,
        col("_predecessor").alias("_place"),
        "seq",
        col("valid_from").alias("valid_to"),
    )
    revisions = initial_versions.unionByName(
        predecessor_updates, allowMissingColumns=True
    )
    history = scan(
        revisions,
        event_key,
        ["seq"],
        known_to_seq=lead_value("seq"),
        _event=last_non_null("_described"),
    )
    return history.filter(col("_event.op") != DELETE).select(
        col("_event.seq").alias("event_seq"),
        col("seq").alias("known_from_seq"),
        "known_to_seq",
        *alias_to_history_columns(spec, spec.key),
        *(col("_event")[name].alias(spec.stored_name(name)) for name in spec.non_key),
        col("_event.valid_from").alias("valid_from"),
        "valid_to",
    )
