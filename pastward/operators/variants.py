"""Alternatives to the default history, which has one version per event in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lead,
    lit,
    struct,
    when,
)

from pastward.functions.time import date_from_millis, from_millis
from pastward.operators.constraints import filter_valid_events
from pastward.operators.events import deduplicate, build_snapshot_events
from pastward.operators.grouping import get_latest_per_key
from pastward.operators.history import filter_known_ops, fold, alias_to_history_columns
from pastward.operators.timeline import Timeline, lead_value, last_non_null, lag_value
from pastward.session import materialize
from pastward.spec import (
    CAPTURE_ORDER,
    CURRENT,
    DELETE,
    END,
    SNAPSHOT_READ,
    START,
    UPDATE,
    TableSpec,
)


def business_time(time_col: str) -> Column:
    """Return a change's effective time: `time_col`, falling back to capture time for deletes and nulls."""
    return coalesce(when(col("op") != DELETE, col(time_col)), from_millis("ts_ms"))


def build_event_time_history(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a history from deduplicated events in capture-time order, so that no versions overlap."""
    return fold(
        deduplicate(events, spec),
        spec,
        CAPTURE_ORDER,
        sized_by=filter_known_ops(events, spec),
    )


def build_business_time_history(
    events: DataFrame, spec: TableSpec, time_col: str
) -> DataFrame:
    """Build a history in arrival order, with validity intervals in business time."""
    return fold(events, spec, effective=business_time(time_col))


def build_bootstrapped_history(
    source: DataFrame, snapshot_time: datetime, events: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build a history from a source table snapshot followed by the change log. Snapshot reads open versions."""
    snapshot = build_snapshot_events(source, spec, snapshot_time).withColumn(
        "_is_log", lit(False)
    )
    feed = snapshot.unionByName(
        events.select("seq", *spec.content, lit(True).alias("_is_log"))
    )
    return fold(feed, spec.opened_by(*spec.open_ops, SNAPSHOT_READ), ["_is_log", "seq"])


def build_transfer_aware_history(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a history in which a key-changing update also closes the old key's version. Requires a `before` struct."""
    old_key = [col("before")[name].alias(name) for name in spec.key]
    is_key_change = (col("op") == UPDATE) & (struct(*old_key) != struct(*spec.key))
    key_ops = array(
        struct("op", *spec.key),
        when(is_key_change, struct(lit(DELETE).alias("op"), *old_key)),
    )
    expanded_events = filter_valid_events(events, spec).select(
        "seq", *spec.non_key, "ts_ms", inline(array_compact(key_ops))
    )
    # Materialize to avoid reparsing the envelopes, because `fold` reads its input more than once.
    return fold(materialize(expanded_events), spec)


def build_tracked_history(
    events: DataFrame, spec: TableSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history that versions only `tracked_cols` (SCD Type 2) and overwrites other columns in place.

    `first_seq` identifies the event that opened the version.
    """
    state = when(col("op") != DELETE, struct(*tracked_cols))
    valid_events = filter_valid_events(events, spec).select(
        "seq", "op", *spec.names, from_millis("ts_ms").alias("_at")
    )
    timeline = Timeline.of(
        valid_events, spec.key, ["seq"], filter_known_ops(events, spec)
    ).scan(
        _before=lag_value(state), _after=lead_value(state), **{END: lead_value("_at")}
    )
    is_state_change = ~state.eqNullSafe(col("_before"))
    with_version_start = timeline.scan(
        _opening=last_non_null(when(is_state_change, struct("seq", "_at")))
    ).rows
    return with_version_start.filter(
        state.isNotNull() & ~state.eqNullSafe(col("_after"))
    ).select(
        col("_opening.seq").alias("first_seq"),
        *alias_to_history_columns(spec, spec.identity),
        col("_opening._at").alias(START),
        *spec.attributes,
        END,
        col(END).isNull().alias(CURRENT),
    )


def build_daily_history(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a history with at most one version per key and day, from the day's last event. `end_date` is exclusive."""
    dated_events = filter_valid_events(events, spec).select(
        "seq", *spec.content, date_from_millis("ts_ms").alias("start_date")
    )
    latest_per_day = get_latest_per_key(
        dated_events, [*spec.key, "start_date"], CAPTURE_ORDER
    )
    # Each key now has at most one row per calendar day.
    end_date = lead("start_date").over(
        Window.partitionBy(*spec.key).orderBy("start_date")
    )
    versions = latest_per_day.withColumn("end_date", end_date).filter(
        col("op") != DELETE
    )
    return versions.select(
        *alias_to_history_columns(spec, spec.key),
        "start_date",
        *alias_to_history_columns(spec, spec.non_key),
        "end_date",
        col("end_date").isNull().alias(CURRENT),
    )
