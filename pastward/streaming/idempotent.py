"""Maintains a history from an at-least-once topic, without reapplying redelivered events or restoring stale values.

Spark's state store tracks the first delivery of each decoded event, and a watermark evicts entries older than the
horizon. Spark silently drops rows that arrive behind the watermark, so every record is also sent through a stateless
branch. Each batch uses that branch to route events too old to deduplicate to a side table. The lateness cutoff follows
arrival order, so it is independent of batch boundaries, and it is never behind the watermark.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.time import FIRST_MS, duration_micros, duration_millis
from pastward.jobs.ingest import (
    APPLIED,
    Layout,
    classify_records,
    create_history,
    merge_into_history,
    quarantine_records,
)
from pastward.operators.skew import HotKeys
from pastward.operators.timeline import running_max, scan
from pastward.session import cached
from pastward.sources.batches import Batch, prepare_batch
from pastward.sources.feeds import Feed
from pastward.sources.progress import Progress
from pastward.sources.tables import Table, history_table
from pastward.spec import Field, TableSpec
from pastward.streaming.runner import start_batches

OPENING_SEQ = "opening_seq"

_FIRST = "first"


def get_first_deliveries(
    events: DataFrame, spec: TableSpec, horizon: timedelta
) -> DataFrame:
    """Return an update-mode stream with each distinct event in a batch and the lowest `seq` seen for it so far.

    Unlike `dropDuplicates`, an aggregation controls which duplicate is kept and combines duplicates before the shuffle.
    """
    # Shift event times past the epoch, as the initial watermark would drop anything at or before it.
    shifted = timestamp_millis(col("ts_ms") - FIRST_MS + 1)
    watermarked = events.withColumn("_time", shifted).withWatermark(
        "_time", f"{duration_millis(horizon) + 1} milliseconds"
    )
    return (
        watermarked.groupBy("_time", "partition", *spec.content)
        .agg(F.min("seq").alias("seq"))
        .drop("_time")
    )


def _flag_late_events(
    events: DataFrame, row_count: int, prev_max_us: int | None, horizon: timedelta
) -> DataFrame:
    ts_us = col("ts_ms") * 1000
    hot_keys = HotKeys.of(events, ["partition"], row_count)
    scanned = scan(
        events, ["partition"], ["seq"], hot_keys, _reached=running_max(ts_us)
    )
    return scanned.withColumn(
        "_too_old",
        ts_us < greatest("_reached", lit(prev_max_us)) - duration_micros(horizon),
    )


def start_idempotent_consumer(
    spark: SparkSession,
    *,
    topic: Feed,
    spec: TableSpec,
    history: str,
    quarantine: str,
    too_old: str,
    checkpoint: str,
    horizon: timedelta = timedelta(hours=1),
    layout: Layout = "messages",
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each event once, deduplicating by decoded content and retaining state only for the `horizon`.

    An event captured more than `horizon` before the latest previously received event goes to the `too_old` table,
    whether or not it is a duplicate. With multiple partitions, the horizon should therefore exceed the lag between
    them. Each version also records its message's `opening_seq`. Reprocessing is a no-op, and a new record behind the
    committed progress raises `OutOfOrder`. A new checkpoint rebuilds the state from the topic, which must still
    retain the last horizon of messages.
    """
    history_spec = replace(spec, fields=(*spec.fields, Field(OPENING_SEQ, "bigint")))
    table = history_table(spark, history, history_spec)
    quarantine_table = Table(spark, quarantine)
    late_table = Table(spark, too_old)
    outcome = col("outcome")
    is_late = (outcome == APPLIED) & col("_too_old")
    create_history(table, history_spec)

    def write_batch(batch: Batch, flagged: DataFrame) -> None:
        late_count, max_ts_us = flagged.agg(
            count_if(is_late), F.max("_reached")
        ).first()
        batch = replace(
            batch,
            records=flagged,
            progress=batch.progress.merged(Progress(clock=max_ts_us)),
        )
        if late_count or not late_table.exists():
            batch.write_to(
                late_table,
                lambda df: df.filter(is_late).select("partition", "seq", *spec.content),
            )
        deduplicated = flagged.filter(
            (outcome == _FIRST) & ~col("_too_old")
        ).withColumn(OPENING_SEQ, col("seq"))
        merge_into_history(replace(batch, records=deduplicated), table, history_spec)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            committed = table.progress()
            batch = prepare_batch(batch_df.filter(outcome != _FIRST), topic, committed)
            if batch.counts:
                quarantine_records(batch, quarantine_table)
                events = batch_df.filter(
                    outcome.isin(APPLIED, _FIRST) & committed.unseen(topic.name)
                )
                with cached(
                    _flag_late_events(events, 2 * batch.size, committed.clock, horizon)
                ) as flagged:
                    write_batch(batch, flagged)

    records = classify_records(topic.stream(spark), spec, layout)
    first_seen = get_first_deliveries(
        records.filter(outcome == APPLIED), spec, horizon
    ).withColumn("outcome", lit(_FIRST))
    return start_batches(
        records.unionByName(first_seen, allowMissingColumns=True),
        process_batch,
        checkpoint,
        interval,
        "update",
    )
