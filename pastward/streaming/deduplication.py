"""Streaming deduplication of redelivered topic messages."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.time import duration_micros, to_micros
from pastward.operators.events import deduplicate_within_window
from pastward.operators.grouping import get_latest_per_key
from pastward.session import cached
from pastward.sources.batches import open_batch
from pastward.sources.feeds import Feed
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.streaming.runner import start_batches


def _with_digest(messages: DataFrame) -> DataFrame:
    return messages.withColumn("digest", unhex(sha2("value", 256)))


def _select_digests(messages: DataFrame) -> DataFrame:
    return messages.filter(col("digest").isNotNull()).select(
        "digest", "seq", "appended_at"
    )


def start_deduplication(
    spark: SparkSession,
    *,
    source: Feed,
    topic: Feed,
    memory: str,
    checkpoint: str,
    within: timedelta = timedelta(hours=1),
    interval: str | None = None,
) -> StreamingQuery:
    """Republish each message unless an identical payload was appended at most `within` before it.

    Dropped duplicates also extend the window, and null values always pass through. Each batch commits its payload
    digests and the maximum broker timestamp so far to the state table at `memory`. A batch reads only the commits
    whose timestamp is at or after its earliest message minus `within`, so older digests expire and the source is
    never re-read. The result is exact even with out-of-order timestamps, provided that the retention policy keeps
    enough commits to cover the maximum lag.
    """
    state_table = Table(spark, memory)
    topic.create(spark)

    def process_batch(batch_df: DataFrame) -> None:
        with open_batch(
            _with_digest(batch_df), source, state_table.progress()
        ) as batch:
            if not batch.counts:
                return
            appended_us = to_micros("appended_at")
            digests = _select_digests(batch.records)
            min_us, max_us = batch.records.agg(
                F.min(appended_us), F.max(appended_us)
            ).first()
            seen_digests = (
                state_table.read_since(min_us - duration_micros(within))
                if state_table.exists()
                else digests.limit(0)
            )
            with cached(
                deduplicate_within_window(batch.records, seen_digests, within).drop(
                    "digest"
                )
            ) as deduped_df:
                replace(batch, records=deduped_df).publish_to(
                    topic, ["key"] if "key" in deduped_df.columns else [], lambda df: df
                )
            state_table.write(
                get_latest_per_key(digests, ["digest"], ["seq"]),
                batch.progress.merged(Progress(clock=max_us)),
            )

    return start_batches(source.stream(spark), process_batch, checkpoint, interval)
