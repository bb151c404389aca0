"""Maintains small materialized views over a feed of change events. Late events are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.time import from_millis
from pastward.operators.activity import activity_spans, change_rates, merge_sessions
from pastward.operators.grouping import build_key_filter
from pastward.operators.history import alias_to_history_columns
from pastward.operators.source_rows import get_latest_events
from pastward.session import overridden
from pastward.sources.batches import prepare_batch
from pastward.sources.feeds import Feed
from pastward.sources.tables import DELETED, Table
from pastward.spec import DELETE, TableSpec
from pastward.streaming.runner import start_batches


def holdings_table(spark: SparkSession, path: str, spec: TableSpec) -> Table:
    return Table(spark, path, spec.history_key, spec.history_key)


def rates_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, ("window_start",))


def sessions_table(spark: SparkSession, path: str, spec: TableSpec) -> Table:
    return Table(spark, path, (*spec.key, "session_start"), spec.key)


def start_current_state(
    spark: SparkSession,
    *,
    source: Feed,
    spec: TableSpec,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest row per non-deleted key, with `since_ts` and `last_seq`, without reading the target table."""
    table = holdings_table(spark, target, spec)

    def build_upserts(events: DataFrame) -> DataFrame:
        return get_latest_events(events, spec).select(
            *alias_to_history_columns(spec, spec.key),
            *alias_to_history_columns(spec, spec.non_key),
            from_millis("ts_ms").alias("since_ts"),
            col("seq").alias("last_seq"),
            (col("op") == DELETE).alias(DELETED),
        )

    def process_batch(events: DataFrame) -> None:
        prepare_batch(events, source, table.progress()).write_to(table, build_upserts)

    return start_batches(source.stream(spark), process_batch, checkpoint, interval)


def start_change_rates(
    spark: SparkSession,
    *,
    source: Feed,
    target: str,
    checkpoint: str,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
    state_partitions: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain operation counts over sliding windows. Spark's state store holds one row per time window.

    Keep `state_partitions` low: few rows remain after partial aggregation, and each partition writes a file per batch.
    """
    counts = change_rates(source.stream(spark), length, slide)
    with overridden(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
        return start_batches(
            counts, rates_table(spark, target).write, checkpoint, interval, "update"
        )


def _compute_session_changes(
    events: DataFrame, stored: DataFrame | None, spec: TableSpec, gap: timedelta
) -> DataFrame:
    """Return upserts for new, extended or merged sessions, and a tombstone for each superseded stored session."""
    spans = activity_spans(events, spec.key, gap).withColumn("_stored", lit(False))
    if stored is not None:
        spans = spans.unionByName(stored.withColumn("_stored", lit(True)))
    stored_starts = collect_list(when(col("_stored"), col("session_start"))).alias(
        "_stored_starts"
    )
    sessions = merge_sessions(
        spans, spec.key, gap, stored_starts, bool_and("_stored").alias("_untouched")
    )
    starts = array_union(array("session_start"), "_stored_starts")
    changed = sessions.filter(~col("_untouched")).withColumn("_start", explode(starts))
    return changed.select(
        *spec.key,
        col("_start").alias("session_start"),
        "session_end",
        "events",
        "deletes",
        (col("_start") != col("session_start")).alias(DELETED),
    )


def start_edit_sessions(
    spark: SparkSession,
    *,
    source: Feed,
    spec: TableSpec,
    target: str,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each key's changes, grouping consecutive events that are at most `gap` apart.

    Spark's built-in session windows require a watermark, which would drop late events that extend or merge sessions.
    """
    table = sessions_table(spark, target, spec)

    def process_batch(events: DataFrame) -> None:
        batch = prepare_batch(events, source, table.progress())
        stored = (
            table.read(
                narrow=build_key_filter(batch.records.select(*spec.key), batch.size)
            )
            if table.exists()
            else None
        )
        batch.write_to(
            table,
            lambda new_events: _compute_session_changes(new_events, stored, spec, gap),
        )

    events = source.stream(spark).select("partition", "seq", "op", *spec.key, "ts_ms")
    return start_batches(events, process_batch, checkpoint, interval)
