"""Maintains a history ordered by capture time from a feed with slightly out-of-order events."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.time import duration_millis
from pastward.operators.constraints import cast_to_schema, filter_valid_events
from pastward.operators.grouping import build_key_filter
from pastward.operators.history import fold
from pastward.operators.timeline import Timeline, max_before, overall_max
from pastward.session import cached
from pastward.sources.batches import Batch, prepare_batch
from pastward.sources.feeds import Feed
from pastward.sources.tables import DELETED, Table, history_table
from pastward.spec import CAPTURE_ORDER, TableSpec
from pastward.streaming.runner import start_batches


def _judge(
    batch: Batch, buffer: Table, spec: TableSpec, tolerance: timedelta
) -> DataFrame:
    """Union new events with their keys' buffered events, flagged `_new`, `_too_late` and `_buffered` (to be retained).

    The buffer retains only the events within `tolerance` of each key's latest event, plus the last event before
    those, because no event accepted in the future can sort any earlier.
    """
    events = filter_valid_events(batch.records, spec)
    merged = events.withColumn("_new", lit(True))
    if buffer.exists():
        buffered_events = buffer.read(
            narrow=build_key_filter(events.select(*spec.key), batch.size)
        )
        merged = merged.unionByName(buffered_events.withColumn("_new", lit(False)))
    ts = col("ts_ms")
    too_late = (
        col("_new") & (ts < col("_reached") - duration_millis(tolerance))
    ).eqNullSafe(True)
    is_final = ts < col("_newest") - duration_millis(tolerance)
    timeline = Timeline.of(merged, spec.key, ["seq"], events).scan(
        _reached=max_before(ts), _newest=overall_max(ts)
    )
    scanned = timeline.scan(
        _last_settled=overall_max(when(is_final & ~too_late, struct(*CAPTURE_ORDER)))
    ).rows
    is_buffered = ~too_late & (~is_final | (col("seq") == col("_last_settled.seq")))
    return scanned.select(
        *merged.columns, too_late.alias("_too_late"), is_buffered.alias("_buffered")
    )


def start_reordering_consumer(
    spark: SparkSession,
    *,
    source: Feed,
    spec: TableSpec,
    history: str,
    too_late: str,
    buffer: str,
    checkpoint: str,
    tolerance: timedelta = timedelta(hours=1),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply change events in capture-time order, rewriting recent versions as needed so that none overlap.

    An event more than `tolerance` behind its key's latest event goes to the `too_late` table instead. Lateness is
    evaluated per key in arrival order, so unlike a watermark it does not depend on batch boundaries.
    """
    columns = ["partition", "seq", *spec.content]
    table = history_table(spark, history, spec)
    late_table = Table(spark, too_late)
    buffer_table = Table(spark, buffer, (*spec.key, "seq"), spec.key)
    is_late = col("_too_late")
    is_new = col("_new")
    is_buffered = col("_buffered")

    def process_batch(events: DataFrame) -> None:
        batch = prepare_batch(events, source, buffer_table.progress())
        with cached(_judge(batch, buffer_table, spec, tolerance)) as flagged:
            replace(batch, records=flagged.filter(is_late)).write_to(
                late_table, lambda df: df.select(*columns)
            )
            versions = fold(
                flagged.filter(~is_late), spec, CAPTURE_ORDER, sized_by=batch.records
            )
            batch.upsert_into(table, cast_to_schema(versions, spec))
            buffer_changes = flagged.filter(is_new == is_buffered)
            batch.upsert_into(
                buffer_table,
                buffer_changes.select(*columns, (~is_buffered).alias(DELETED)),
            )

    return start_batches(
        source.stream(spark).select(*columns), process_batch, checkpoint, interval
    )
