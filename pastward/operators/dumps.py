"""Operators for periodic full dumps of a source table, identified by `dump_date`.

Rows are deduplicated, so a source row appears at most once per dump, which bounds the size of window partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from pastward.functions.arithmetic import count_at_or_below
from pastward.functions.time import date_from_millis, midnight_millis
from pastward.operators.constraints import filter_valid_events
from pastward.operators.grouping import get_latest_per_key
from pastward.spec import (
    CAPTURE_ORDER,
    CREATE,
    CURRENT,
    DELETE,
    SOURCE_ID,
    UPDATE,
    TableSpec,
)


@dataclass(frozen=True)
class _DumpCalendar:
    """The sorted dump dates as an array literal, indexed from 1. There is at most one dump per calendar day."""

    dates: Column
    size: int

    @classmethod
    def of(cls, dumps: DataFrame) -> _DumpCalendar:
        dump_dates = dumps.agg(sort_array(collect_set("dump_date"))).first()[0]
        date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dump_dates)
        return cls(
            expr(f"cast(array({date_literals}) AS array<date>)"), len(dump_dates)
        )

    def exports_by(self, day: Column) -> Column:
        """Count the dumps taken on or before `day`."""
        return count_at_or_below(self.dates, self.size, day)

    def date_of(self, dump_index: Column) -> Column:
        """Return the date of the dump at `dump_index`, or null if the index is past the last dump."""
        return try_element_at(self.dates, dump_index)


def _with_adjacent_values(
    dumps: DataFrame, row_id: str, value_columns: Sequence[str]
) -> DataFrame:
    """Add each row's values from the previous (`_before`) and next (`_after`) dump, or null where it is absent."""
    calendar = _DumpCalendar.of(dumps)
    deduplicated = dumps.select(row_id, "dump_date", *value_columns).distinct()
    window = Window.partitionBy(row_id).orderBy("_number")
    dump_index = col("_number")
    row_values = struct(*value_columns)
    return deduplicated.withColumn(
        "_number", calendar.exports_by(col("dump_date"))
    ).withColumns(
        {
            "_before": when(
                lag(dump_index).over(window) == dump_index - 1,
                lag(row_values).over(window),
            ),
            "_after": when(
                lead(dump_index).over(window) == dump_index + 1,
                lead(row_values).over(window),
            ),
            "_next_date": calendar.date_of(dump_index + 1),
        }
    )


def derive_events_from_dumps(dumps: DataFrame, spec: TableSpec) -> DataFrame:
    """Diff consecutive dumps into change events at midnight of each dump date, starting from an empty table."""
    value_columns = [name for name in spec.names if name != spec.source_id]
    with_adjacent = _with_adjacent_values(dumps, spec.source_id, value_columns)

    def build_event(
        date_column: str, op: Column, populated_columns: Sequence[str]
    ) -> Column:
        fields = (
            when(lit(name in populated_columns), col(name)).alias(name)
            for name in value_columns
        )
        return struct(
            midnight_millis(date_column).alias("ts_ms"), op.alias("op"), *fields
        )

    is_upserted = ~struct(*value_columns).eqNullSafe(col("_before"))
    is_deleted = col("_after").isNull() & col("_next_date").isNotNull()
    events = array(
        when(
            is_upserted,
            build_event(
                "dump_date",
                when(col("_before").isNull(), CREATE).otherwise(UPDATE),
                value_columns,
            ),
        ),
        when(is_deleted, build_event("_next_date", lit(DELETE), spec.key)),
    )
    return with_adjacent.select(spec.source_id, inline(array_compact(events)))


def build_history_from_dumps(
    dumps: DataFrame, row_id: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build one version per run of consecutive dumps in which a row is unchanged. `end_date` is exclusive."""
    row_values = struct(*value_columns)
    with_adjacent = _with_adjacent_values(dumps, row_id, value_columns)
    run_start = when(~row_values.eqNullSafe(col("_before")), col("dump_date"))
    runs = with_adjacent.withColumn(
        "start_date",
        F.max(run_start).over(Window.partitionBy(row_id).orderBy("_number")),
    )
    return runs.filter(~row_values.eqNullSafe(col("_after"))).select(
        col(row_id).alias(SOURCE_ID),
        "start_date",
        *value_columns,
        col("_next_date").alias("end_date"),
        col("_next_date").isNull().alias(CURRENT),
    )


def _replay_log(
    source: DataFrame, events: DataFrame, spec: TableSpec, calendar: _DumpCalendar
) -> DataFrame:
    """Replay the log to reconstruct the source table as of each `dump_date`, with row values in the `_log` struct."""
    row_id = spec.source_id
    state = struct(*spec.attributes)
    event_date = date_from_millis("ts_ms")
    events_in_range = filter_valid_events(events, spec).filter(
        event_date < array_max(calendar.dates)
    )
    after_image = when(col("op") != DELETE, state)
    changes = events_in_range.select(
        row_id,
        calendar.exports_by(event_date).alias("_missed"),
        *CAPTURE_ORDER,
        after_image.alias("_log"),
    )
    initial_states = source.select(row_id, lit(0).alias("_missed"), state.alias("_log"))
    states = get_latest_per_key(
        changes.unionByName(initial_states, allowMissingColumns=True),
        [row_id, "_missed"],
        CAPTURE_ORDER,
    )
    # Each source row now has at most one state per dump. A state applies to every dump until the next one takes effect.
    end_index = lead("_missed", 1, calendar.size).over(
        Window.partitionBy(row_id).orderBy("_missed")
    )
    state_ranges = states.withColumn("_stop", end_index).filter(col("_log").isNotNull())
    dump_dates = F.slice(
        calendar.dates, col("_missed") + 1, col("_stop") - col("_missed")
    )
    return state_ranges.select(explode(dump_dates).alias("dump_date"), row_id, "_log")


def find_replay_mismatches(
    source: DataFrame,
    events: DataFrame,
    dumps: DataFrame,
    spec: TableSpec,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Reconcile each dump with the log replayed onto `source`, returning the `problem` and both rows per mismatch.

    `spec` is keyed by the source id. `column_mapping` maps each of its attributes to the column name in the dumps.
    """
    dump_values = struct(
        *(col(column_mapping[name]).alias(name) for name in spec.attributes)
    )
    dump_rows = dumps.select(
        "dump_date", spec.source_id, dump_values.alias("_dump")
    ).distinct()
    joined = _replay_log(source, events, spec, _DumpCalendar.of(dumps)).join(
        dump_rows, ["dump_date", spec.source_id], "full"
    )
    log_row, dump_row = col("_log"), col("_dump")
    return joined.filter(~log_row.eqNullSafe(dump_row)).select(
        "dump_date",
        spec.source_id,
        when(dump_row.isNull(), "only_in_log")
        .when(log_row.isNull(), "only_in_dump")
        .otherwise("differs")
        .alias("problem"),
        *(log_row[name].alias(name) for name in spec.attributes),
        *(dump_row[name].alias(column_mapping[name]) for name in spec.attributes),
    )
