"""Reports per-batch lag and throughput metrics for a topic's consumer."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_subtract
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.comparison import first_match
from pastward.functions.time import duration_millis, to_millis
from pastward.jobs.ingest import APPLIED, IGNORED, QUARANTINED
from pastward.session import cached, create_empty_df
from pastward.sources.batches import Batch
from pastward.sources.feeds import Feed, with_partition
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.spec import TableSpec
from pastward.streaming.consumer import start_consumer

_log = logging.getLogger(__name__)

_COLUMNS = {
    **dict.fromkeys(
        ("first_seq", "last_seq", "messages", APPLIED, IGNORED, QUARANTINED), "bigint"
    ),
    **dict.fromkeys(("backlog", "behind_ms", "max_delay_ms"), "bigint"),
    **dict.fromkeys(("seconds", "messages_per_second"), "double"),
    "alert": "string",
}


@dataclass(frozen=True)
class HealthLimits:
    """Thresholds above which a batch triggers an alert."""

    backlog: int = 1_000_000
    behind: timedelta = timedelta(minutes=15)
    reject_share: float = 0.01


class _ArrivalTracker:
    """Tracks a topic's message count and latest append time incrementally, reading each message only once."""

    def __init__(
        self, feed: str, read: Callable[[Progress], DataFrame], applied: Progress
    ) -> None:
        self._feed = feed
        self._read = read
        self._seen = applied
        self.newest_ms = None

    def backlog(self, applied: Progress) -> int:
        """Count the messages that arrived since the last call and return the total not yet applied."""
        by_partition = self._read(self._seen).groupBy(col("partition").cast("string"))
        rows = by_partition.agg(
            F.max("seq"), F.count("*"), F.max(to_millis("appended_at"))
        ).collect()
        total = self._total(self._seen) + sum(count for _, _, count, _ in rows)
        offsets = {
            **self._seen.offsets.get(self._feed, {}),
            **{partition: seq for partition, seq, _, _ in rows},
        }
        self._seen = Progress({self._feed: offsets}, {self._feed: {"arrived": total}})
        self.newest_ms = max(
            (
                ms
                for ms in (self.newest_ms, *(row[3] for row in rows))
                if ms is not None
            ),
            default=None,
        )
        return max(total - self._total(applied), 0)

    def _total(self, progress: Progress) -> int:
        return sum(progress.counts.get(self._feed, {}).values())


def batch_health(
    batch: Batch,
    seconds: float,
    backlog: int,
    latest_ms: int | None,
    limits: HealthLimits,
) -> DataFrame:
    """Return one row of health metrics for an applied batch of classified messages.

    `backlog` is the number of pending messages and `latest_ms` is the topic's latest append time. In the result,
    `behind_ms` is the lag between the batch's latest message and the topic's, and `max_delay_ms` is the maximum
    latency from capture to topic among the batch's events.
    """
    appended_ms = to_millis("appended_at")
    batch_size = batch.size
    metrics = batch.records.agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        lit(batch_size).cast("bigint").alias("messages"),
        *(
            lit(batch.counts[outcome]).cast("bigint").alias(outcome)
            for outcome in (APPLIED, IGNORED, QUARANTINED)
        ),
        lit(backlog).cast("bigint").alias("backlog"),
        greatest(lit(latest_ms if backlog else None) - F.max(appended_ms), lit(0))
        .cast("bigint")
        .alias("behind_ms"),
        F.max(try_subtract(appended_ms, "ts_ms")).alias("max_delay_ms"),
        lit(seconds).alias("seconds"),
        lit(batch_size / seconds).alias("messages_per_second"),
    )
    alerts = [
        (col("backlog") > limits.backlog, "backlog"),
        (col("behind_ms") > duration_millis(limits.behind), "behind"),
        (col(QUARANTINED) > limits.reject_share * batch_size, "rejects"),
    ]
    return metrics.withColumn("alert", first_match(alerts))


def start_monitored_consumer(
    spark: SparkSession,
    *,
    topic: Feed,
    spec: TableSpec,
    history: str,
    quarantine: str,
    health: str,
    checkpoint: str,
    limits: HealthLimits = HealthLimits(),
    upstream: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the consumer, appending a row to the `health` table per batch and logging a warning per alert.

    The backlog is the number of messages in the topic after the batch. When replaying an archive, pass it as
    `upstream` to also count messages that have not reached the topic yet. A report missed because of a crash is
    written on restart.
    """
    health_table = Table(spark, health)
    health_table.create(create_empty_df(spark, _COLUMNS))

    def read_unseen(seen: Progress) -> DataFrame:
        return (
            topic.read(spark, seen)
            if upstream is None
            else with_partition(upstream).filter(seen.unseen(topic.name))
        )

    tracker = None

    def report_health(batch: Batch, seconds: float) -> None:
        nonlocal tracker
        tracker = tracker or _ArrivalTracker(topic.name, read_unseen, batch.progress)
        backlog = tracker.backlog(batch.progress)
        with cached(
            batch_health(batch, seconds, backlog, tracker.newest_ms, limits)
        ) as report:
            health_table.write(report, batch.progress)
            metrics = report.first()
        if metrics.alert:
            _log.warning("consumer of %s: %s", topic.name, metrics.asDict())

    return start_consumer(
        spark,
        topic=topic,
        spec=spec,
        history=history,
        quarantine=quarantine,
        checkpoint=checkpoint,
        interval=interval,
        observer=report_health,
        observed=health_table.progress,
    )
