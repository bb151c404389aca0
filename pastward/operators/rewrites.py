"""Derives a new history or a change log from an existing history whose source events are no longer available."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from pastward.functions.time import timestamp_literal, to_millis, truncate_to_second
from pastward.operators.constraints import cast_to_schema
from pastward.operators.grouping import (
    join_lookup,
    get_latest_per_key,
    semi_join,
    anti_join,
)
from pastward.operators.history import alias_to_history_columns
from pastward.operators.timeline import (
    Timeline,
    lead_value,
    last_non_null,
    lag_value,
    row_number,
    scan,
)
from pastward.spec import CURRENT, DELETE, END, OP_TYPE, SNAPSHOT_READ, START, TableSpec


def repair(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Cap each version's end at the next version's start and update the current flags. `repaired` marks changed rows.

    An end earlier than the start is ignored. Gaps are preserved.
    """
    scanned = scan(
        history, spec.history_key, spec.version_order, _next_start=lead_value(START)
    )
    end = least(when(col(END) >= col(START), col(END)), col("_next_start"))
    is_changed = ~end.eqNullSafe(col(END)) | (end.isNull() != col(CURRENT))
    return scanned.withColumns(
        {END: end, CURRENT: end.isNull(), "repaired": is_changed}
    ).drop("_next_start")


def coalesce_versions(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge runs of contiguous versions of a source row with equal attributes, counting them in `merged_versions`."""
    values = struct(*spec.attributes).alias("values")
    start_state, end_state = (
        struct(col(bound).alias("at"), values) for bound in (START, END)
    )
    neighbours = Timeline.of(history, spec.primary_key[:-1], [START]).scan(
        _number=row_number(),
        _before=lag_value(end_state),
        _after=lead_value(start_state),
    )
    run_start = when(
        ~start_state.eqNullSafe(col("_before")), struct("_number", START, OP_TYPE)
    )
    runs = neighbours.scan(_first=last_non_null(run_start)).rows.filter(
        ~end_state.eqNullSafe(col("_after"))
    )
    merged = runs.withColumns({name: col("_first")[name] for name in (START, OP_TYPE)})
    return merged.select(
        *history.columns,
        (col("_number") - col("_first._number") + 1).alias("merged_versions"),
    )


def roll_back(history: DataFrame, moment: datetime) -> DataFrame:
    """Roll the history back to `moment` by dropping later versions and reopening those closed after it."""
    is_closed_later = (col(END) > timestamp_literal(moment)).eqNullSafe(True)
    reopen_cols = {
        END: when(~is_closed_later, col(END)),
        CURRENT: is_closed_later | col(CURRENT),
    }
    return history.filter(col(START) <= timestamp_literal(moment)).withColumns(
        reopen_cols
    )


def is_closed_by(cutoff: datetime) -> Column:
    """Return whether a row is closed and cannot match any lookup at or after `cutoff`. Never null."""
    return (
        ~col(CURRENT) & col(END).isNotNull() & (col(END) <= timestamp_literal(cutoff))
    )


def drop_expired_keys(
    history: DataFrame, spec: TableSpec, cutoff: datetime
) -> DataFrame:
    """Drop every row of the keys whose versions all started and were closed by `cutoff`."""
    is_expired = is_closed_by(cutoff) & (col(START) <= timestamp_literal(cutoff))
    return semi_join(history, history.filter(~is_expired), spec.history_key)


def truncate_to_seconds(
    history: DataFrame, spec: TableSpec, renames: Mapping[str, str]
) -> DataFrame:
    """Truncate start and end to seconds, deduplicate by primary key keeping the latest row, and rename columns."""
    truncated = history.withColumns(
        {
            "_exact": col(START),
            START: truncate_to_second(START),
            END: truncate_to_second(END),
        }
    )
    return (
        get_latest_per_key(truncated, spec.primary_key, ["_exact"])
        .drop("_exact")
        .withColumnsRenamed(dict(renames))
    )


def to_events(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Reconstruct a change log from the history, numbered per key by `event_no`.

    Each version emits its opening event, plus a delete at its end unless another version starts at that time.
    """
    keys = spec.history_key
    start_counts = history.groupBy(*keys, col(START).alias(END)).agg(
        count("*").alias("_starting")
    )
    self_match_count = (col(START) == col(END)).cast("int")
    closed = join_lookup(
        history.filter(col(END).isNotNull()), start_counts, [*keys, END], "left"
    )
    deleted = closed.filter(coalesce("_starting", lit(0)) == self_match_count)

    def build_events(
        versions: DataFrame, op: Column, ts_col: str, *attributes: str
    ) -> DataFrame:
        columns = [
            op.alias("op"),
            to_millis(ts_col).alias("ts_ms"),
            lit(ts_col == END).alias("_closes"),
        ]
        return versions.select(
            *spec.primary_key,
            *attributes,
            END,
            col(END).isNull().alias("_open"),
            *columns,
        )

    opening_events = build_events(history, col(OP_TYPE), START, *spec.attributes)
    change_log = opening_events.unionByName(
        build_events(deleted, lit(DELETE), END), allowMissingColumns=True
    )
    order_by = ["ts_ms", "_closes", "_open", END, *spec.version_order[1:], START]
    numbered = scan(change_log, keys, order_by, opening_events, event_no=row_number())
    fields = (col(spec.stored_name(name)).alias(name) for name in spec.names)
    return numbered.select("event_no", "op", *fields, "ts_ms")


def compute_resync_upserts(
    history: DataFrame, source: DataFrame, spec: TableSpec, taken_at: datetime
) -> DataFrame:
    """Return the rows to upsert, with their `action`, so that each key's single current version matches a source row.

    For each key, the latest current row that matches a source row is retained. All other current rows are closed at
    `taken_at`. A key with no match gets a new version from its source row with the highest id.
    """
    snapshot = source.select(*alias_to_history_columns(spec, spec.names))
    current = history.filter(col(CURRENT))
    keys = list(spec.history_key)
    snapshot_ts = timestamp_literal(taken_at)
    matched = semi_join(current, snapshot, snapshot.columns).select(*spec.primary_key)
    retained = get_latest_per_key(matched, keys, spec.version_order)
    close_cols = {END: snapshot_ts, CURRENT: lit(False), "action": lit("closed")}
    open_cols = {
        START: snapshot_ts,
        CURRENT: lit(True),
        OP_TYPE: lit(SNAPSHOT_READ),
        "action": lit("opened"),
    }
    closed = current.join(retained, list(spec.primary_key), "left_anti").withColumns(
        close_cols
    )
    latest_source = get_latest_per_key(
        snapshot, keys, [spec.stored_name(name) for name in spec.identity]
    )
    opened = anti_join(latest_source, retained, keys).withColumns(open_cols)
    upserts = closed.unionByName(opened, allowMissingColumns=True)
    return cast_to_schema(
        get_latest_per_key(upserts, spec.primary_key, [CURRENT]), spec, "action"
    )
