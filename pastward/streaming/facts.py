"""Streaming joins of facts with history and live changes. Each fact has an ID, a business key and an event time.

Rows with the same ID are duplicates. Results are upserted by ID, so duplicates and retried batches have no effect.
Both sides of a join are stored in tables because Spark's state store would require a watermark and drop late rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.arithmetic import floor_div
from pastward.functions.comparison import any_of
from pastward.functions.time import from_millis, duration_millis, to_micros, to_millis
from pastward.operators.constraints import filter_valid_events
from pastward.operators.events import filter_change_events
from pastward.operators.grouping import RowFilter, join_lookup, build_key_filter
from pastward.operators.lookups import (
    join_last_event,
    join_latest_as_of,
    count_recent_changes,
    time_bucket,
)
from pastward.session import cached
from pastward.sources.batches import prepare_batch
from pastward.sources.feeds import Feed
from pastward.sources.tables import Table
from pastward.spec import END, START, TableSpec
from pastward.streaming.runner import start_batches
from pastward.streaming.settling import SettlingLog

AT_MS = "at_ms"

_DAY_MS = 86_400_000
_MAX_TIME_RANGES = 32
# Number of keys with the oldest changes that get their own predicate, so outliers do not widen the scan for all keys.
_STRAGGLERS = 10


@dataclass(frozen=True)
class FactColumns:
    """The names of a fact's ID and event time columns. Business key columns are named as in the history table."""

    id: str
    at: str

    def table(self, spark: SparkSession, path: str) -> Table:
        """Return a table keyed by fact ID."""
        return Table(spark, path, (self.id,))

    def timed_table(self, spark: SparkSession, path: str) -> Table:
        """Return a table for the output of `timed`, keyed by fact ID and clustered by event time."""
        return Table(spark, path, (self.id,), (AT_MS,))

    def timed(self, facts: DataFrame) -> DataFrame:
        """Add the event time in epoch milliseconds. Parquet data skipping works on integers but not `timestamp_ntz`."""
        return facts.withColumn(AT_MS, to_millis(self.at))


def _timestamp_literal(epoch_ms: int) -> Column:
    return from_millis(lit(epoch_ms).cast("bigint"))


def _get_time_range(facts: DataFrame, time_col: str) -> tuple[int, int]:
    """Return exclusive lower and upper bounds on the facts' event times, in epoch milliseconds."""
    min_ms, max_ms = facts.agg(
        F.min(to_millis(time_col)), F.max(to_millis(time_col))
    ).first()
    return (min_ms or 0) - 1, (max_ms or 0) + 1


def _read_overlapping_versions(
    facts: DataFrame, time_range: tuple[int, int], history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the versions of the facts' keys that overlap `time_range`. The key range filter enables file skipping."""
    overlaps_range = (col(START) <= _timestamp_literal(time_range[1])) & (
        col(END).isNull() | (col(END) > _timestamp_literal(time_range[0]))
    )
    return history.filter(overlaps_range).transform(
        build_key_filter(facts.select(*spec.history_key))
    )


def get_covering_day_ranges(timestamps: DataFrame) -> list[tuple[int, int]]:
    """Return a bounded number of whole-day ranges covering an epoch millisecond column, skipping the largest gaps."""
    days = sorted(
        day
        for (day,) in timestamps.select(floor_div(timestamps.columns[0], _DAY_MS))
        .distinct()
        .collect()
    )
    gap_indices = sorted(
        (i for i in range(1, len(days)) if days[i] > days[i - 1] + 1),
        key=lambda i: days[i - 1] - days[i],
    )
    splits = [0, *sorted(gap_indices[: _MAX_TIME_RANGES - 1]), len(days)]
    return [
        (days[start] * _DAY_MS, (days[end - 1] + 1) * _DAY_MS)
        for start, end in zip(splits, splits[1:])
        if days
    ]


def _find_unresolved_facts(
    facts: DataFrame, target_table: Table, columns: FactColumns
) -> DataFrame:
    deduped_df = facts.distinct()
    if not target_table.exists():
        return deduped_df
    return deduped_df.join(
        target_table.read(narrow=build_key_filter(facts.select(columns.id))),
        columns.id,
        "left_anti",
    )


def _union_feeds(
    spark: SparkSession,
    facts: Feed,
    changes: Feed,
    fact_cols: list[str],
    spec: TableSpec,
) -> DataFrame:
    """Union both feeds so they share a checkpoint. Each row has either a `fact` or a `change` struct."""
    fact_stream = facts.stream(spark).select(struct(*fact_cols).alias("fact"))
    change_stream = changes.stream(spark).select(
        struct("partition", "seq", *spec.content).alias("change")
    )
    return fact_stream.unionByName(change_stream, allowMissingColumns=True)


def _unpack_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.filter(col(struct_col).isNotNull()).select(f"{struct_col}.*")


def start_enrichment(
    spark: SparkSession,
    *,
    facts: Feed,
    columns: FactColumns,
    history: DataFrame,
    spec: TableSpec,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each fact to `target` once, enriched with the latest version of its key valid at its event time."""
    target_table = columns.table(spark, target)

    def process_batch(batch_df: DataFrame) -> None:
        with (
            cached(
                _find_unresolved_facts(batch_df, target_table, columns)
            ) as new_facts,
            cached(
                _read_overlapping_versions(
                    new_facts, _get_time_range(new_facts, columns.at), history, spec
                )
            ) as versions,
        ):
            target_table.write(join_latest_as_of(new_facts, columns.at, versions, spec))

    return start_batches(
        facts.stream(spark).drop("partition"), process_batch, checkpoint, interval
    )


def preceded_by(events: DataFrame, spec: TableSpec) -> RowFilter:
    """Build a filter for facts with a same-key event at or before their `at_ms`, pruning most others from the scan."""
    earliest_per_key = events.groupBy(*spec.key).agg(F.min("ts_ms").alias("_earliest"))
    oldest_rows = earliest_per_key.orderBy("_earliest").take(_STRAGGLERS + 1)
    time_filters = [col(AT_MS) >= row._earliest for row in oldest_rows]
    key_filters = [col(spec.key[0]) == row[0] for row in oldest_rows[:_STRAGGLERS]]
    scan_filter = any_of(
        [
            *(
                time_filter & key_filter
                for time_filter, key_filter in zip(time_filters, key_filters)
            ),
            *time_filters[_STRAGGLERS:],
        ]
    )

    def filter_facts(facts: DataFrame) -> DataFrame:
        joined_df = join_lookup(facts.filter(scan_filter), earliest_per_key, spec.key)
        return joined_df.filter(col(AT_MS) >= col("_earliest")).drop("_earliest")

    return filter_facts


def start_live_as_of(
    spark: SparkSession,
    *,
    facts: Feed,
    columns: FactColumns,
    changes: Feed,
    history: DataFrame,
    spec: TableSpec,
    target: str,
    log: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich each fact on arrival with an as-of join, and recompute it when an earlier change arrives late.

    Each fact is joined to the latest preceding change for its key by capture time. If there is none, it falls back
    to the latest valid version in `history`, which covers the period before the feed. `log` stores the changes
    received so far, and lookups for recent facts read only its last few weeks.
    """
    fact_cols = [columns.id, *spec.key, columns.at]
    target_table = columns.timed_table(spark, target)
    event_log = SettlingLog(spark, log, spec)

    def enrich_and_upsert(pending_facts: DataFrame) -> None:
        time_range = _get_time_range(pending_facts, columns.at)
        with (
            cached(
                event_log.events_for(pending_facts, columns.at, time_range)
            ) as events,
            cached(
                _read_overlapping_versions(pending_facts, time_range, history, spec)
            ) as versions,
            cached(
                join_last_event(pending_facts, columns.at, events, spec)
            ) as joined_df,
        ):
            event = col("event")
            value_cols = (
                event[name].alias(spec.stored_name(name)) for name in spec.non_key
            )
            matched_df = joined_df.filter(event.isNotNull()).select(
                *fact_cols, *value_cols
            )
            fallback_df = join_latest_as_of(
                joined_df.filter(event.isNull()).drop("event"),
                columns.at,
                versions,
                spec,
            )
            target_table.write(
                columns.timed(matched_df.union(fallback_df.select(*matched_df.columns)))
            )

    def process_batch(batch_df: DataFrame) -> None:
        events = filter_valid_events(_unpack_struct(batch_df, "change"), spec)
        event_log.append(events, changes)
        pending_facts = _find_unresolved_facts(
            _unpack_struct(batch_df, "fact"), target_table, columns
        )
        if target_table.exists():
            # A fact's key and event time are the same in every commit, so it is safe to filter before merging commits.
            stale_df = target_table.read(narrow=preceded_by(events, spec))
            pending_facts = pending_facts.union(stale_df.select(*fact_cols))
        with cached(pending_facts):
            enrich_and_upsert(pending_facts)

    return start_batches(
        _union_feeds(spark, facts, changes, fact_cols, spec),
        process_batch,
        checkpoint,
        interval,
    )


def start_recent_change_alerts(
    spark: SparkSession,
    *,
    facts: Feed,
    columns: FactColumns,
    changes: Feed,
    spec: TableSpec,
    target: str,
    fact_log: str,
    change_log: str,
    checkpoint: str,
    within: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each fact occurring at most `within` after a change to its key, regardless of arrival order.

    Event time is divided into buckets of length `within`. Each batch recomputes counts only for facts in the buckets
    affected by its facts and changes, and reads only the days covering those buckets from the two time-sorted logs.
    """
    fact_cols = [columns.id, *spec.key, columns.at]
    alerts_table = columns.table(spark, target)
    facts_table = columns.timed_table(spark, fact_log)
    changes_table = Table(spark, change_log, cluster_by=("ts_ms",))
    fact_bucket = time_bucket(to_micros(columns.at), within)
    event_bucket = time_bucket(col("ts_ms") * 1000, within)

    def recompute_alerts(affected_buckets: DataFrame) -> None:
        bucket_ms = duration_millis(within)
        day_ranges = get_covering_day_ranges(
            affected_buckets.select((col("_cell") * bucket_ms).alias("ms"))
        )
        candidate_changes = changes_table.read().filter(
            any_of(
                col("ts_ms").between(start - bucket_ms, end + bucket_ms)
                for start, end in day_ranges
            )
        )
        is_in_range = any_of(
            col(AT_MS).between(start, end + bucket_ms) for start, end in day_ranges
        )
        # A fact's event time never changes, so it is safe to push this filter down to each commit.
        candidate_facts = facts_table.read(
            narrow=lambda df: df.filter(is_in_range)
        ).withColumn("_cell", fact_bucket)
        with cached(
            candidate_facts.transform(build_key_filter(affected_buckets)).select(
                *fact_cols
            )
        ) as affected_facts:
            alerts_table.write(
                count_recent_changes(
                    affected_facts, columns.at, candidate_changes, spec.key, within
                )
            )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_facts = _unpack_struct(batch_df, "fact").dropna()
        events = filter_change_events(_unpack_struct(batch_df, "change")).select(
            "partition", "seq", *spec.key, "ts_ms"
        )
        facts_table.write(columns.timed(incoming_facts.distinct()))
        prepare_batch(events, changes, changes_table.progress()).write_to(
            changes_table, lambda df: df
        )
        change_buckets = events.select(
            *spec.key, explode(array(event_bucket, event_bucket + 1)).alias("_cell")
        )
        recompute_alerts(
            change_buckets.union(incoming_facts.select(*spec.key, fact_bucket))
        )

    return start_batches(
        _union_feeds(spark, facts, changes, fact_cols, spec),
        process_batch,
        checkpoint,
        interval,
    )
