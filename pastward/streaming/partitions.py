"""Maintains a deterministic history from a topic in which a key's messages span multiple partitions.

Offsets are not comparable across partitions, so partitions are merged by broker timestamp. A message's merge time is
the running maximum of `appended_at` in its partition, which never decreases. Messages are applied in order of merge
time, partition and offset. Each is buffered in an inbox table until the low watermark passes it, meaning that no
partition can still deliver a message that sorts before it. The order is thus independent of batch boundaries and lag.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.time import duration_micros, to_micros
from pastward.jobs.ingest import (
    APPLIED,
    Layout,
    classify_records,
    create_history,
    merge_events,
    quarantine_records,
)
from pastward.operators.skew import HotKeys
from pastward.operators.timeline import running_max, scan
from pastward.sources.batches import open_batch
from pastward.sources.feeds import Feed
from pastward.sources.progress import Progress, lookup_by_partition
from pastward.sources.tables import Table, history_table
from pastward.spec import Field, TableSpec
from pastward.streaming.runner import start_batches

_log = logging.getLogger(__name__)

# Counter in the history's progress for late messages that arrived after the merge had advanced past their position.
OVERTAKEN = "overtaken"

# A position in the merge order: (merge time in epoch microseconds, partition).
Watermark = tuple[int, int]

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_ORIGIN = (Field("partition_no", "bigint"), Field("partition_offset", "bigint"))


def compute_low_watermark(
    merge_times: dict[str, int], partitions: int, max_lag: timedelta | None = None
) -> Watermark:
    """Return the earliest position a future message can have, given each partition's latest merge time."""
    floor = (
        _EARLIEST
        if max_lag is None or not merge_times
        else max(merge_times.values()) - duration_micros(max_lag)
    )
    return min(
        (max(merge_times.get(str(partition), _EARLIEST), floor), partition)
        for partition in range(partitions)
    )


def _at_or_before_watermark(watermark: Watermark) -> Column:
    merge_time = col("merge_time")
    return (merge_time <= watermark[0]) & (
        (merge_time < watermark[0]) | (col("partition") <= watermark[1])
    )


class _PartitionMerger:
    """Buffers received events in the inbox and releases them to the history. Both steps are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Feed,
        spec: TableSpec,
        history: str,
        inbox: str,
    ) -> None:
        self._topic, self._spec = topic, spec
        self._traced = replace(spec, fields=(*spec.fields, *_ORIGIN))
        self._history = history_table(spark, history, self._traced)
        self._inbox = Table(spark, inbox)
        create_history(self._history, self._traced)

    def clocks(self) -> dict[str, int]:
        return self._inbox.progress().clocks.get(self._topic.name, {})

    def is_caught_up(self) -> bool:
        return self._topic.read(self._inbox.spark, self._inbox.progress()).isEmpty()

    def receive(
        self, records: DataFrame, partitions: int, layout: Layout, quarantine: Table
    ) -> None:
        """Quarantine new invalid records and write the valid ones to the inbox with their merge time."""
        appended_us = coalesce(to_micros("appended_at"), lit(_EARLIEST))
        with open_batch(
            classify_records(records, self._spec, layout),
            self._topic,
            self._inbox.progress(),
        ) as batch:
            if not batch.counts:
                return
            merge_times = dict(
                batch.records.groupBy(col("partition").cast("string"))
                .agg(F.max(appended_us))
                .collect()
            )
            if unknown := sorted(set(merge_times) - set(map(str, range(partitions)))):
                raise ValueError(
                    f"{batch.feed} has more than the {partitions} partitions to merge: {unknown}"
                )
            quarantine_records(batch, quarantine)

            hot_keys = HotKeys.of(batch.records, ["partition"], batch.size)
            scanned = scan(
                batch.records,
                ["partition"],
                ["seq"],
                hot_keys,
                _reached=running_max(appended_us),
            )
            merge_time = greatest("_reached", lookup_by_partition(self.clocks())).alias(
                "merge_time"
            )
            columns = (merge_time, "partition", "seq", *self._spec.content)
            events = scanned.filter(col("outcome") == APPLIED).select(*columns)
            time_progress = Progress(
                clock=max(merge_times.values()), clocks={batch.feed: merge_times}
            )
            self._inbox.write(events, batch.progress.merged(time_progress))

    def release(self, watermark: Watermark) -> None:
        """Apply buffered events up to `watermark`, skipping inbox commits that predate the last release."""
        if not self._inbox.exists():
            return
        feed = self._topic.name
        version = self._history.version()
        committed = self._history.progress()
        last_applied = max(
            ((ts, int(p)) for p, ts in committed.clocks.get(feed, {}).items()),
            default=(_EARLIEST, 0),
        )
        ready = self._inbox.read_since(last_applied[0]).filter(
            _at_or_before_watermark(watermark) & committed.unseen(feed)
        )
        partition_stats = ready.groupBy(
            col("partition").cast("string").alias("name")
        ).agg(
            F.max("seq").alias("offset"),
            F.max("merge_time").alias("clock"),
            count("*").alias("events"),
            count_if(
                _at_or_before_watermark((last_applied[0], last_applied[1] - 1))
            ).alias("overtaken"),
        )
        if not (partition_stats := partition_stats.collect()):
            return
        if late_count := sum(row.overtaken for row in partition_stats):
            _log.warning(
                "%d messages of %s apply out of turn, as the merge went on without them",
                late_count,
                feed,
            )
        progress = Progress(
            offsets={feed: {row.name: row.offset for row in partition_stats}},
            counts={
                feed: {
                    OVERTAKEN: committed.counts.get(feed, {}).get(OVERTAKEN, 0)
                    + late_count
                }
            },
            clocks={feed: {row.name: row.clock for row in partition_stats}},
        )
        events = ready.withColumns(
            {
                "partition_no": col("partition").cast("bigint"),
                "partition_offset": col("seq"),
                "seq": struct("merge_time", "partition", "seq"),
            }
        )
        merge_events(
            events,
            sum(row.events for row in partition_stats),
            self._history,
            version,
            self._traced,
            progress,
        )


def start_partitioned_consumer(
    spark: SparkSession,
    *,
    topic: Feed,
    partitions: int,
    spec: TableSpec,
    history: str,
    inbox: str,
    quarantine: str,
    checkpoint: str,
    layout: Layout = "messages",
    max_lag: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Consume all `partitions` of an unkeyed topic and apply their messages in a total order, up to the low watermark.

    Each version also records the `partition_no` and `partition_offset` of the message that opened it. No message is
    dropped, and redelivered events are applied again.

    Args:
        max_lag: How far the merge may lag behind the fastest partition. By default, an idle partition blocks all
            others until it receives a message or `drain_partitions` is called. With a limit, a message that arrives
            after the merge has passed its position is applied immediately and counted as `overtaken` in the
            history's progress.
    """
    merger = _PartitionMerger(spark, topic, spec, history, inbox)
    quarantine_table = Table(spark, quarantine)

    def process_batch(records: DataFrame) -> None:
        merger.receive(records, partitions, layout, quarantine_table)
        merger.release(compute_low_watermark(merger.clocks(), partitions, max_lag))

    return start_batches(topic.stream(spark), process_batch, checkpoint, interval)


def drain_partitions(
    spark: SparkSession, *, topic: Feed, spec: TableSpec, history: str, inbox: str
) -> DataFrame:
    """Flush buffered events and return the history. Call once all partitions have ended and the consumer is stopped."""
    merger = _PartitionMerger(spark, topic, spec, history, inbox)
    if not merger.is_caught_up():
        raise ValueError(
            f"{topic.name} has messages that the consumer has not read yet"
        )
    merger.release((_LATEST, 0))
    return Table(spark, history).read()
