"""Encodes a table's raw change envelopes as wire messages and publishes them to the change topic."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pastward.operators.envelopes import accepted, read_envelopes
from pastward.operators.events import build_snapshot_events
from pastward.operators.timeline import add_global_row_number
from pastward.operators.wire import encode
from pastward.session import materialize
from pastward.sources.batches import Batch, prepare_batch, open_batch
from pastward.sources.feeds import Feed, FolderFeed
from pastward.sources.folders import Folder
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.spec import TableSpec
from pastward.streaming.runner import split_into_ranges, start_batches

_log = logging.getLogger(__name__)

_SNAPSHOT = "snapshot"


def start_producer(
    spark: SparkSession,
    *,
    source: Feed,
    spec: TableSpec,
    topic: Feed,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish change events for the spec's table, preserving arrival order per key.

    Rejected envelopes are dropped, and their counts are logged and stored in a folder topic's progress. Delivery is
    exactly-once for a folder topic and at-least-once for Kafka.
    """
    topic.create(spark)

    def encode_messages(envelopes: DataFrame) -> DataFrame:
        return accepted(envelopes).select(
            "partition", "seq", *spec.key, encode(spec).alias("value")
        )

    def process_batch(envelopes: DataFrame) -> None:
        with open_batch(envelopes, source, topic.progress(spark)) as batch:
            batch.publish_to(topic, spec.key, encode_messages)
        _log.info("%s: %s", source.name, dict(batch.counts))

    envelopes = read_envelopes(source.stream(spark), spec).select(
        "partition", "seq", *spec.content, "outcome"
    )
    return start_batches(envelopes, process_batch, checkpoint, interval)


def start_snapshot_producer(
    spark: SparkSession,
    *,
    table: DataFrame,
    taken_at: datetime,
    changes: Feed,
    spec: TableSpec,
    topic: Feed,
    checkpoint: str,
    snapshot_rows: int = 10_000_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Publishes a source table's rows as snapshot reads, by id, and then a feed of its change events.

    Messages are numbered consecutively across both. A folder topic takes the snapshot in one step, and records that
    together with the messages. Kafka cannot, so there the snapshot is kept with the checkpoint and sent in ranges of
    about `snapshot_rows`. A restart goes on with the same snapshot, and repeats at most the range that was under way.
    """
    topic.create(spark)

    def publish(batch: Batch) -> None:
        published = sum(
            sum(counts.values()) for counts in topic.progress(spark).counts.values()
        )

        def encode_messages(events: DataFrame) -> DataFrame:
            df = add_global_row_number(
                events.select("partition", "seq", *spec.content),
                ["partition", "seq"],
                "_number",
            )
            return df.select(
                (col("_number") + published).alias("seq"),
                *spec.key,
                encode(spec).alias("value"),
            )

        batch.publish_to(topic, spec.key, encode_messages, is_sorted=True)

    def publish_in_chunks(snapshot_events: DataFrame) -> None:
        if not (staging_table := Table(spark, f"{checkpoint}/{_SNAPSHOT}")).exists():
            staging_table.write(snapshot_events)
        unsent = prepare_batch(
            staging_table.read(), _SNAPSHOT, Progress(staging_table.progress().offsets)
        )
        for chunk in split_into_ranges(
            unsent.records, "seq", math.ceil(unsent.size / snapshot_rows)
        ):
            publish(batch := prepare_batch(chunk, _SNAPSHOT, Progress()))
            staging_table.record(batch.progress)

    checkpoint_dir = Folder(spark, checkpoint)
    if (
        not checkpoint_dir.has(f"{_SNAPSHOT}.json")
        and not topic.progress(spark).offsets
    ):
        snapshot_events = build_snapshot_events(table, spec, taken_at)
        if isinstance(topic, FolderFeed):
            publish(prepare_batch(materialize(snapshot_events), _SNAPSHOT, Progress()))
        else:
            publish_in_chunks(snapshot_events)
        checkpoint_dir.write_json(
            f"{_SNAPSHOT}.json", {"taken_at": taken_at.isoformat()}
        )

    def process_batch(events: DataFrame) -> None:
        publish(prepare_batch(events, changes, topic.progress(spark)))

    return start_batches(changes.stream(spark), process_batch, checkpoint, interval)
