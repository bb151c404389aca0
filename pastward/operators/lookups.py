"""Point-in-time lookups for one key, for all keys, or for a fact table.

Validity depends only on a version's start and end. A history built in arrival order can contain overlapping
versions, so each function documents whether it returns all of them or only the latest.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from pastward.functions.arithmetic import floor_div
from pastward.functions.comparison import all_of, valid_at
from pastward.functions.time import (
    from_millis,
    timestamp_literal,
    duration_micros,
    to_micros,
)
from pastward.operators.constraints import filter_valid_events
from pastward.operators.grouping import build_key_filter
from pastward.operators.intervals import (
    Intervals,
    join_latest_change,
    join_best_covering,
    join_covering,
    scan_as_of,
)
from pastward.operators.time_layout import END_US, clustered_valid_at
from pastward.operators.timeline import (
    Scan,
    last_non_null,
    running_max,
    running_sum,
    scan,
    total,
)
from pastward.operators.variants import business_time
from pastward.spec import CURRENT, DELETE, END, START, TableSpec


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return all versions valid at `moment`. If the history is clustered by time, few other rows are read."""
    return history.filter(
        clustered_valid_at(moment)
        if END_US in history.columns
        else valid_at(timestamp_literal(moment))
    )


def lookup(
    history: DataFrame, spec: TableSpec, key: Mapping[str, object], moment: datetime
) -> DataFrame:
    """Return the attributes of all versions of one key valid at `moment`. The whole predicate is pushed down."""
    if set(key) != set(spec.history_key):
        raise ValueError(f"a lookup needs a value for each of {list(spec.history_key)}")
    key_history = history.filter(
        all_of(col(name) == lit(value) for name, value in key.items())
    )
    return as_of(key_history, moment).select(*spec.attributes)


def filter_current(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current."""
    return history.filter(col(CURRENT))


def get_current_with_counts(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the current rows with their count per key in `current_versions`, which is 1 in a consistent history."""
    return scan(
        filter_current(history),
        spec.history_key,
        spec.version_order,
        current_versions=total(lit(1)),
    )


def select_versions(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the history without its metadata columns."""
    return history.select(*spec.primary_key, *spec.attributes, END)


def join_as_of(
    facts: DataFrame, at: str, history: DataFrame, spec: TableSpec, how: str = "left"
) -> DataFrame:
    """Join each fact to all versions of its key valid at its timestamp `at`. `how` is "left" or "inner"."""
    return join_covering(
        facts, at, Intervals(select_versions(history, spec)), spec.history_key, how
    )


def join_latest_as_of(
    facts: DataFrame, at: str, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Left join each fact to the latest version of its key valid at its timestamp."""
    return join_best_covering(
        facts,
        at,
        Intervals(select_versions(history, spec)),
        spec.history_key,
        spec.version_order,
    )


def join_last_known(
    facts: DataFrame, at: str, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Join each distinct fact to its key's latest version starting at or before `at`, and add a `still_valid` flag."""
    tiebreaker = next(iter(spec.version_order[1:]), None)
    joined = join_latest_change(
        facts,
        at,
        select_versions(history, spec),
        START,
        tiebreaker,
        spec.history_key,
        "_version",
    )
    flattened = joined.select(*facts.columns, "_version.*")
    return flattened.withColumn("still_valid", valid_at(col(at)).eqNullSafe(True))


def join_last_event(
    facts: DataFrame, at: str, events: DataFrame, spec: TableSpec
) -> DataFrame:
    """As-of join each distinct fact to its key's latest valid event by capture time, as the `event` struct.

    The struct is null if there is no such event. After a delete, its value fields are null.
    """
    values = (when(col("op") != DELETE, col(name)).alias(name) for name in spec.non_key)
    states = filter_valid_events(events, spec).select(
        *spec.key, from_millis("ts_ms").alias("since"), "seq", *values
    )
    return join_latest_change(facts, at, states, "since", "seq", spec.key, "event")


def find_restated_facts(
    facts: DataFrame, at: str, events: DataFrame, spec: TableSpec, time_col: str
) -> DataFrame:
    """Return the distinct facts whose as-of attributes differ between capture time and the business time in `time_col`.

    The `captured` and `registered` structs hold the attributes on each time axis. Every event is added to its key's
    timeline once per axis, so one pass computes both.
    """

    def make_entry(axis: str, start: Column) -> Column:
        return struct(lit(axis).alias("clock"), start.alias("since"))

    def get_last_state(axis: str) -> Scan:
        return last_non_null(when(col("change.clock") == axis, struct("change.held")))

    entries = array(
        make_entry("captured", from_millis("ts_ms")),
        make_entry("registered", business_time(time_col)),
    )
    attributes = when(col("op") != DELETE, struct(*spec.attributes)).alias("held")
    timelines = filter_valid_events(events, spec).select(
        *spec.key, "seq", attributes, inline(entries)
    )
    valid_facts = facts.dropna(subset=[*spec.key, at])
    scans_by_axis = {axis: get_last_state(axis) for axis in ("captured", "registered")}
    scanned = scan_as_of(
        valid_facts, at, timelines, "since", "seq", spec.key, **scans_by_axis
    )
    enriched = scanned.withColumns({axis: col(axis)["held"] for axis in scans_by_axis})
    return enriched.filter(~col("captured").eqNullSafe(col("registered")))


def time_bucket(epoch_micros: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `duration` that contains the timestamp."""
    return floor_div(epoch_micros, duration_micros(duration))


def count_recent_changes(
    facts: DataFrame,
    at: str,
    events: DataFrame,
    keys: tuple[str, ...],
    lookback: timedelta,
) -> DataFrame:
    """Return the distinct facts whose key has events between `at - lookback` and `at`, both inclusive.

    `changes` counts those events and `last_seq` is their highest `seq`. Time is split into buckets of size `lookback`,
    so a fact's window is a prefix of its own bucket plus a suffix of the previous one. Both are running aggregates,
    the second in reverse order, so facts are never joined to individual events.
    """
    directions = explode(array(lit(False), lit(True))).alias("_backwards")
    is_reversed = col("_backwards")
    partition_cols = [*keys, "_backwards", "_block"]

    def assign_buckets(df: DataFrame, micros: Column, sort_col: str) -> DataFrame:
        position_cols = {
            "_block": time_bucket(micros, lookback),
            sort_col: when(is_reversed, -micros).otherwise(micros),
        }
        return df.select("*", directions).withColumns(position_cols)

    window_bound = to_micros(at) - when(
        is_reversed, duration_micros(lookback)
    ).otherwise(0)
    bucketed_facts = assign_buckets(
        facts.dropna(subset=[*keys, at]), window_bound, "_edge"
    )
    changes = assign_buckets(
        events.select(*keys, "seq", "ts_ms"), col("ts_ms") * 1000, "since"
    ).drop("ts_ms")
    partial_aggs = scan_as_of(
        bucketed_facts,
        "_edge",
        changes.transform(build_key_filter(bucketed_facts.select(*partition_cols))),
        "since",
        "seq",
        partition_cols,
        changes=running_sum(col("change").isNotNull().cast("int")),
        last_seq=running_max("change.seq"),
    )
    matched = partial_aggs.filter(col("changes") > 0).groupBy(*facts.columns)
    return matched.agg(
        F.sum("changes").alias("changes"), F.max("last_seq").alias("last_seq")
    )
