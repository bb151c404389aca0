"""Reports over a whole history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from pastward.functions.comparison import valid_at
from pastward.functions.time import (
    from_millis,
    timestamp_literal,
    millis_between,
    truncate_to_month,
)
from pastward.operators.constraints import filter_valid_events
from pastward.operators.grouping import get_latest_per_key
from pastward.operators.intervals import Intervals, join_calendar
from pastward.operators.lookups import join_latest_as_of, select_versions
from pastward.operators.timeline import lead_value, lag_value, row_number, scan
from pastward.spec import CAPTURE_ORDER, DELETE, END, START, TableSpec

_ONE_MICROSECOND = timedelta(microseconds=1)


def build_version_timeline(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each version with its `version_no` within the key, the previous version's attributes, and `duration_ms`."""
    lag_scans = {f"previous_{name}": lag_value(name) for name in spec.attributes}
    numbered = scan(
        history,
        spec.history_key,
        spec.version_order,
        version_no=row_number(),
        **lag_scans,
    )
    duration = millis_between(START, END).alias("duration_ms")
    return numbered.select(
        *spec.primary_key, *spec.attributes, "version_no", *lag_scans, duration
    )


def diff_snapshots(
    history: DataFrame, spec: TableSpec, old_ts: datetime, new_ts: datetime
) -> DataFrame:
    """Return keys whose latest valid version differs between two timestamps, with `change` and the old and new values."""
    value_cols = [*spec.version_order[1:], *spec.attributes]
    filters = {
        "old": valid_at(timestamp_literal(old_ts)),
        "new": valid_at(timestamp_literal(new_ts)),
    }
    latest_aggs = (
        max_by(struct(*value_cols), when(is_valid, struct(*spec.version_order))).alias(
            side
        )
        for side, is_valid in filters.items()
    )
    snapshots = (
        history.filter(filters["old"] | filters["new"])
        .groupBy(*spec.history_key)
        .agg(*latest_aggs)
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return snapshots.filter(~col("old").eqNullSafe(col("new"))).select(
        *spec.history_key,
        change_type.alias("change"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in filters
            for name in value_cols
        ),
    )


def aggregate_monthly_totals(
    facts: DataFrame, at: str, amount_col: str, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Aggregate distinct facts by month and point-in-time attributes into `facts`, `holders` and `amount`."""
    enriched = join_latest_as_of(
        facts.filter(col(at).isNotNull()).distinct(), at, history, spec
    )
    return enriched.groupBy(truncate_to_month(at).alias("month"), *spec.attributes).agg(
        count("*").alias("facts"),
        count_distinct(*spec.history_key).alias("holders"),
        coalesce(F.sum(amount_col), lit(0)).alias("amount"),
    )


def period_snapshots(
    history: DataFrame, spec: TableSpec, periods: DataFrame
) -> DataFrame:
    """Return each key's latest version at each period's start, flagged `held_throughout` if it covers the whole period."""
    period_starts = periods.select(
        "period_id",
        "period_start",
        "period_end",
        (col("period_start") + lit(_ONE_MICROSECOND)).alias("_opened"),
    )
    pairs = join_calendar(
        Intervals(select_versions(history, spec)),
        Intervals(period_starts, "period_start", "_opened"),
    )
    snapshots = pairs.select(
        "period_id",
        *spec.history_key,
        *spec.version_order[1:],
        START,
        *spec.attributes,
        (col(END).isNull() | (col(END) >= col("period_end"))).alias("held_throughout"),
    )
    return get_latest_per_key(
        snapshots, ["period_id", *spec.history_key], spec.version_order
    )


def aggregate_period_holdings(
    history: DataFrame, spec: TableSpec, periods: DataFrame
) -> DataFrame:
    """Count `versions` and distinct keys (`holders`) and sum their overlap (`held_ms`) by period and attribute value."""
    calendar = Intervals(
        periods.select("period_id", "period_start", "period_end"),
        "period_start",
        "period_end",
    )
    pairs = join_calendar(Intervals(select_versions(history, spec)), calendar)
    overlap_ms = millis_between(
        greatest(START, "period_start"), least(END, "period_end")
    )
    return pairs.groupBy("period_id", *spec.attributes).agg(
        count("*").alias("versions"),
        count_distinct(*spec.history_key).alias("holders"),
        F.sum(overlap_ms).alias("held_ms"),
    )


def _ceil_to_day(ts_col: str) -> Column:
    """Return the first day whose 00:00:00 is at or after the timestamp."""
    return date_add(to_date(col(ts_col) - lit(_ONE_MICROSECOND)), 1)


def _trim_overlapping_day_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's date ranges, from `first` (inclusive) to `stop` (exclusive), so that none overlap."""
    longest = ranges.groupBy(*keys, "first").agg(F.max("stop").alias("stop"))
    # Each key now has at most one row per report day, which bounds the window partition size.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = longest.withColumn(
        "first", greatest("first", F.max("stop").over(preceding_window))
    )
    return trimmed.filter(col("first") < col("stop"))


def daily_holder_counts(
    history: DataFrame, spec: TableSpec, first_day: date, last_day: date
) -> DataFrame:
    """Count the `holders` and `versions` at the start of each day, and the versions `started` and `ended` that day.

    Each version contributes +1 on its first day and -1 after its last, so it is never exploded into a row per day.
    """
    first, last = lit(first_day), lit(last_day)
    day_ranges = history.withColumns(
        {
            "first": greatest(_ceil_to_day(START), first),
            "stop": least(_ceil_to_day(END), date_add(last, 1)),
        }
    )
    has_days = col("first") < col("stop")

    def make_delta(measure: str, day: Column, delta: int = 1) -> Column:
        return struct(
            lit(measure).alias("measure"), day.alias("day"), lit(delta).alias("step")
        )

    def make_deltas(measure: str) -> list[Column]:
        return [
            make_delta(measure, when(has_days, col(bound)), delta)
            for bound, delta in (("first", 1), ("stop", -1))
        ]

    by_version = array(
        *make_deltas("versions"),
        make_delta("started", to_date(START)),
        make_delta("ended", to_date(END)),
    )
    holders = _trim_overlapping_day_ranges(
        day_ranges.filter(has_days), spec.history_key
    )
    by_holder = array(*make_deltas("holders"))
    # A zero delta on the first day guarantees a row for every day, even if the history is empty.
    baseline = history.sparkSession.range(1).select(
        inline(array(make_delta("versions", first, 0)))
    )
    deltas = (
        day_ranges.select(inline(by_version))
        .union(holders.select(inline(by_holder)))
        .union(baseline)
    )
    net_deltas = (
        deltas.filter(col("day").between(first, last))
        .groupBy("measure", "day")
        .agg(F.sum("step").alias("step"))
    )

    # At most four rows per day remain. Deltas of cumulative measures are carried forward to every later day.
    applies_until = when(col("measure").isin("holders", "versions"), last).otherwise(
        col("day")
    )
    exploded = net_deltas.withColumn("day", explode(sequence("day", applies_until)))
    return exploded.groupBy("day").agg(
        *(
            F.sum(when(col("measure") == measure, col("step")).otherwise(0)).alias(
                measure
            )
            for measure in ("holders", "versions", "started", "ended")
        )
    )


def build_event_intervals(
    events: DataFrame, spec: TableSpec, start_col: str, end_col: str
) -> DataFrame:
    """Return an interval per valid non-delete event, from its capture time (`start_col`) to its key's next (`end_col`)."""
    with_start = filter_valid_events(events, spec).withColumn(
        start_col, from_millis("ts_ms")
    )
    with_end = scan(
        with_start, spec.key, CAPTURE_ORDER, **{end_col: lead_value(start_col)}
    )
    return with_end.filter(col("op") != DELETE).select(
        "seq", *spec.names, start_col, end_col
    )
