"""End-to-end pipelines that run a producer and a consumer to load source changes into a history table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pastward.sources.databases import JdbcTable
from pastward.sources.feeds import Feed
from pastward.spec import SNAPSHOT_READ, TableSpec
from pastward.streaming.consumer import start_consumer
from pastward.streaming.producer import start_producer, start_snapshot_producer


def start_capture_to_history(
    spark: SparkSession,
    *,
    source: Feed,
    topic: Feed,
    spec: TableSpec,
    history: str,
    quarantine: str,
    checkpoint: str,
    warehouse: JdbcTable | None = None,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the producer and consumer, checkpointing to `checkpoint/producer` and `checkpoint/consumer`.

    The jobs share only the topic, so they can be restarted independently. Without an `interval`, the consumer
    starts after the producer finishes.
    """
    producer = start_producer(
        spark,
        source=source,
        spec=spec,
        topic=topic,
        checkpoint=f"{checkpoint}/producer",
        interval=interval,
    )
    if interval is None:
        producer.awaitTermination()
    consumer = start_consumer(
        spark,
        topic=topic,
        spec=spec,
        history=history,
        quarantine=quarantine,
        checkpoint=f"{checkpoint}/consumer",
        warehouse=warehouse,
        interval=interval,
    )
    return producer, consumer


def start_snapshot_to_history(
    spark: SparkSession,
    *,
    table: DataFrame,
    taken_at: datetime,
    changes: Feed,
    topic: Feed,
    spec: TableSpec,
    history: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Bootstrap history for a populated source table by publishing its snapshot, then its changes, to the topic.

    The consumer reads only the topic and also opens versions for snapshot read events. Checkpoints and `interval`
    work as in `start_capture_to_history`.
    """
    common_kwargs = {"topic": topic, "interval": interval}
    source_kwargs = {"table": table, "taken_at": taken_at, "changes": changes}
    producer = start_snapshot_producer(
        spark,
        spec=spec,
        checkpoint=f"{checkpoint}/producer",
        **source_kwargs,
        **common_kwargs,
    )
    if interval is None:
        producer.awaitTermination()
    consumer_spec = spec.opened_by(*dict.fromkeys((*spec.open_ops, SNAPSHOT_READ)))
    sink_kwargs = {"history": history, "quarantine": quarantine}
    return producer, start_consumer(
        spark,
        spec=consumer_spec,
        checkpoint=f"{checkpoint}/consumer",
        **sink_kwargs,
        **common_kwargs,
    )
