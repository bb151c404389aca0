"""Builds a type 2 slowly changing dimension (SCD2) from change events: one row per version, with a validity interval.

Every valid event closes its key's current version, and every event except a delete opens a new one. A version
therefore ends at its key's next event, so a whole log can be processed in one ordered pass instead of row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from pastward.functions.time import from_millis
from pastward.operators.constraints import filter_valid_events
from pastward.operators.grouping import get_latest_per_key
from pastward.operators.skew import HotKeys, SkewSource
from pastward.operators.timeline import earliest, lead_value, scan
from pastward.spec import CURRENT, DELETE, END, OP_TYPE, START, TableSpec


def alias_to_history_columns(spec: TableSpec, names: Sequence[str]) -> list[Column]:
    """Alias event columns to their names in the history table."""
    return [col(name).alias(spec.stored_name(name)) for name in names]


def filter_known_ops(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep events with a known operation. This approximates the valid events and is far cheaper to sample."""
    return events.filter(col("op").isin(*spec.open_ops, DELETE))


def _build_versions(
    events: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    start: Column,
    sized_by: SkewSource | None,
) -> DataFrame:
    """Build a history row for each valid event that opens a version, keeping the event's `order_by` columns."""
    with_start = events.select(*spec.names, "op", *order_by, start.alias(START))
    with_end = scan(
        with_start, spec.key, order_by, sized_by, **{END: lead_value(START)}
    )
    return with_end.filter(col("op") != DELETE).select(
        *alias_to_history_columns(spec, spec.identity),
        START,
        *spec.attributes,
        END,
        col(END).isNull().alias(CURRENT),
        col("op").alias(OP_TYPE),
        *order_by,
    )


def fold(
    events: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = ("seq",),
    effective: Column | None = None,
    sized_by: SkewSource | None = None,
) -> DataFrame:
    """Build a history from scratch by applying each key's events in `order_by` order, skipping invalid events.

    An event takes effect at `effective`, which defaults to its `ts_ms`. Versions are deduplicated by primary key,
    keeping the last.
    """
    start = from_millis("ts_ms") if effective is None else effective
    sized_by = filter_known_ops(events, spec) if sized_by is None else sized_by
    versions = _build_versions(
        filter_valid_events(events, spec), spec, order_by, start, sized_by
    )
    return get_latest_per_key(versions, spec.primary_key, order_by).drop(*order_by)


def build_history(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the history from a full change log in arrival order.

    A late event therefore closes the current version before its start, and a redelivered event is applied again.
    """
    return fold(events, spec)


def compute_upserts(
    history: DataFrame,
    events: DataFrame,
    spec: TableSpec,
    settled_col: str | None = None,
    max_events: int | None = None,
) -> DataFrame:
    """Return the rows to upsert into `history`, by primary key, for events that follow those already applied.

    These are the new versions, plus the existing current rows closed by each key's first event. Only current rows
    of the history are read, and they sort ahead of their key's events, so one pass produces both.
    `settled_col` names an extra column that is true for closed rows that replace no existing current row.
    `max_events` is an upper bound on the event count, if known. `seq` may be of any orderable type.
    """
    existing = history.filter(col(CURRENT)).drop(END, CURRENT)
    incoming = filter_valid_events(events, spec).select(
        *alias_to_history_columns(spec, spec.names),
        from_millis("ts_ms").alias(START),
        col("op").alias(OP_TYPE),
        "seq",
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    event_keys = filter_known_ops(events, spec).select(
        *alias_to_history_columns(spec, spec.key), "seq"
    )
    if not (hot_keys := HotKeys.of(event_keys, spec.history_key, max_events)):
        return _close_and_open_versions(combined, spec, hot_keys, settled_col)
    # Hot keys are split across partitions and need a second shuffle to regroup their versions. Other keys skip it.
    cold_upserts = _close_and_open_versions(
        combined.filter(~hot_keys.is_hot),
        spec,
        replace(hot_keys, sizes={}),
        settled_col,
    )
    return cold_upserts.union(
        _close_and_open_versions(
            combined.filter(hot_keys.is_hot), spec, hot_keys, settled_col
        )
    )


def _close_and_open_versions(
    df: DataFrame, spec: TableSpec, hot_keys: HotKeys, settled_col: str | None
) -> DataFrame:
    """Build the `compute_upserts` result from the union of events and existing current rows (those with null `seq`)."""
    is_existing = col("seq").isNull()
    scanned = scan(
        df,
        spec.history_key,
        ["seq"],
        hot_keys,
        _next=lead_value(START),
        _first=earliest(when(~is_existing, col(START))),
    )
    versions = scanned.filter(
        when(is_existing, col("_first").isNotNull()).otherwise(col(OP_TYPE) != DELETE)
    )
    end = when(is_existing, col("_first")).otherwise(col("_next"))
    values = struct(
        *spec.attributes, end.alias(END), end.isNull().alias(CURRENT), OP_TYPE
    )
    # Put the business key first: the rows are already sorted by it, and the output files will be too.
    version_key = dict.fromkeys((*spec.history_key, *spec.primary_key))
    # An existing row has a null `seq`, so any new version with the same primary key replaces it.
    latest = versions.groupBy(*version_key).agg(
        max_by(values, struct("seq")).alias("_last"),
        bool_or(is_existing).alias("_replaces"),
    )
    flag_cols = (
        [(~col("_last")[CURRENT] & ~col("_replaces")).alias(settled_col)]
        if settled_col
        else []
    )
    return latest.select(*spec.primary_key, "_last.*", *flag_cols)


def apply_changes(history: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the full history with the events applied. Applying a log in consecutive batches gives the same rows."""
    upserts = compute_upserts(history, events, spec)
    unchanged = history.join(upserts, list(spec.primary_key), "left_anti")
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def diff_history(existing: DataFrame, desired: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows of `desired` that are missing from `existing` or have different values there.

    The `stored` struct holds the old values and is null for a new primary key.
    """
    value_cols = [name for name in desired.columns if name not in spec.primary_key]
    old_values = existing.select(*spec.primary_key, struct(*value_cols).alias("stored"))
    joined = desired.join(old_values, list(spec.primary_key), "left")
    return joined.filter(~struct(*value_cols).eqNullSafe(col("stored"))).select(
        *desired.columns, "stored"
    )
