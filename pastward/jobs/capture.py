"""Loads archived feeds into typed tables and publishes tables back to feeds."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from pastward.functions.time import FIRST_MS, LAST_MS, from_millis
from pastward.operators.constraints import filter_rejected_events
from pastward.operators.envelopes import (
    ACCEPTED,
    REJECTED,
    UNKNOWN,
    accepted,
    read_envelopes,
    rejected,
    route,
)
from pastward.operators.events import compact_log, build_snapshot_events
from pastward.operators.source_rows import get_latest_events
from pastward.operators.wire import decode, encode
from pastward.session import cached
from pastward.sources.batches import prepare_batch, open_batch
from pastward.sources.feeds import Feed
from pastward.sources.tables import DELETED, Table
from pastward.spec import DELETE, TableSpec

_log = logging.getLogger(__name__)

_POSITION_COLUMNS = ("partition", "seq")
_SNAPSHOT = "snapshot"
_LOG = "log"
_UNROUTABLE = "unroutable"


def record_table(spark: SparkSession, path: str) -> Table:
    """Returns a table of feed records or parsed events, keyed by their position in the feed."""
    return Table(spark, path, _POSITION_COLUMNS)


def _event_rows(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    event_ts = when(col("ts_ms").between(FIRST_MS, LAST_MS), from_millis("ts_ms"))
    return accepted(envelopes).select(
        *_POSITION_COLUMNS, *spec.content, event_ts.alias("event_ts")
    )


def _drop_accepted_text(records: DataFrame) -> DataFrame:
    """Nulls the raw payload of non-rejected records, which would otherwise dominate the batch's cache size."""
    return records.withColumn("value", when(col("outcome") == REJECTED, col("value")))


def _dead_letter_rows(rejected: DataFrame) -> DataFrame:
    return rejected.select(*_POSITION_COLUMNS, "value", "reject_reason")


def normalize_envelopes(
    spark: SparkSession,
    *,
    envelopes: DataFrame,
    spec: TableSpec,
    events: str,
    dead_letters: str,
    feed: str = "envelopes",
) -> tuple[Table, Table]:
    """Adds new envelopes to the event table, or to the dead-letter table if they are rejected. Returns both.

    Counts of accepted, skipped and rejected envelopes are logged and stored in the event table's progress metadata.
    """
    event_table = record_table(spark, events)
    dlq_table = record_table(spark, dead_letters)
    with open_batch(
        _drop_accepted_text(read_envelopes(envelopes, spec)),
        feed,
        event_table.progress(),
    ) as batch:
        batch.set_aside(REJECTED, dlq_table, _dead_letter_rows)
        batch.write_to(event_table, lambda df: _event_rows(df, spec))
    _log.info("%s: %s", feed, dict(batch.counts))
    return event_table, dlq_table


def collect_dead_letters(
    spark: SparkSession,
    *,
    envelopes: DataFrame,
    spec: TableSpec,
    dead_letters: str,
    feed: str = "envelopes",
) -> Table:
    """Adds new rejected envelopes to the dead-letter table, for a feed whose events are consumed separately."""
    table = record_table(spark, dead_letters)
    batch = prepare_batch(envelopes, feed, table.progress())
    batch.write_to(
        table, lambda df: _dead_letter_rows(rejected(read_envelopes(df, spec)))
    )
    return table


def redrive_dead_letters(
    spark: SparkSession, *, spec: TableSpec, dead_letters: str, events: str
) -> Table:
    """Moves recoverable dead letters (wrapped payloads or legacy column names) to an event table.

    The events are committed first, upserted by feed position, so a retry causes no data loss or duplicates.
    """
    event_table = record_table(spark, events)
    dlq_table = record_table(spark, dead_letters)
    dlq_records = dlq_table.read().select(*_POSITION_COLUMNS, "value")
    with cached(
        _event_rows(read_envelopes(dlq_records, spec, repair=True), spec)
    ) as recovered:
        if not (event_table.exists() and recovered.isEmpty()):
            event_table.write(recovered)
            dlq_table.write(
                recovered.select(*_POSITION_COLUMNS, lit(True).alias(DELETED))
            )
    return event_table


def _table_folder_name() -> Column:
    """Builds a source table's folder name. Filesystem-unsafe names are sanitized, with a hash to avoid collisions."""
    database = col("source_db")
    table = col("source_table")
    qualified_name = concat_ws(".", database, table)
    sanitized_name = substring(
        regexp_replace(lower(qualified_name), "[^a-z0-9_.]", "_"), 1, 100
    )
    return (
        when((database == UNKNOWN) & (table == UNKNOWN), _UNROUTABLE)
        .when(
            qualified_name.rlike(r"\A[a-z0-9_]{1,64}\.[a-z0-9_]{1,64}\z"),
            qualified_name,
        )
        .otherwise(concat_ws("-", sanitized_name, F.hex(xxhash64(database, table))))
    )


def route_envelopes(
    spark: SparkSession, *, envelopes: DataFrame, target: str, feed: str = "envelopes"
) -> Table:
    """Appends new envelopes, unchanged, to their source table's `destination` partition, or to `unroutable`."""
    table = Table(spark, target, partition_by=("destination",))
    batch = prepare_batch(envelopes, feed, table.progress())
    batch.write_to(
        table, lambda df: route(df).withColumn("destination", _table_folder_name())
    )
    return table


def decode_messages(
    spark: SparkSession,
    *,
    messages: DataFrame,
    spec: TableSpec,
    events: str,
    rejects: str,
    feed: str = "messages",
) -> tuple[Table, Table]:
    """Strictly decodes new topic messages into the event table, sending failures to the reject table. Returns both."""
    event_table = record_table(spark, events)
    reject_table = record_table(spark, rejects)
    outcome = when(col("reject_reason").isNull(), ACCEPTED).otherwise(REJECTED)
    decoded = _drop_accepted_text(decode(messages, spec).withColumn("outcome", outcome))
    with open_batch(decoded, feed, event_table.progress()) as batch:
        batch.set_aside(REJECTED, reject_table, _dead_letter_rows)
        batch.write_to(
            event_table,
            lambda df: accepted(df).select(*_POSITION_COLUMNS, *spec.content),
        )
    return event_table, reject_table


def publish_events(
    spark: SparkSession,
    *,
    events: DataFrame,
    spec: TableSpec,
    topic: Feed,
    feed: str = "events",
) -> None:
    """Serializes unpublished events and publishes them to the topic, preserving per-key order."""
    topic.create(spark)
    batch = prepare_batch(events, feed, topic.progress(spark))
    batch.publish_to(
        topic,
        spec.key,
        lambda df: df.select(
            *_POSITION_COLUMNS, *spec.key, encode(spec).alias("value")
        ),
    )


def quarantine_unusable(
    spark: SparkSession, *, events: DataFrame, spec: TableSpec, quarantine: str
) -> Table:
    """Overwrites the quarantine table with the events that the history skips or cannot store, each with a `reason`."""
    table = Table(spark, quarantine)
    table.replace(filter_rejected_events(events.select("seq", *spec.content), spec))
    return table


def start_feed(
    spark: SparkSession,
    *,
    source: DataFrame,
    taken_at: datetime,
    events: DataFrame,
    spec: TableSpec,
    target: str,
) -> Table:
    """Writes a feed that opens with the source table's rows as snapshot reads and goes on with the logged events.

    Consumers read the `snapshot` phase and then the `log` phase, each by `position`. The snapshot is the table's
    first commit and is never taken twice; a rerun only adds the events logged since.
    """

    def tag_phase(df: DataFrame, phase: str) -> DataFrame:
        return df.select(
            lit(phase).alias("phase"), col("seq").alias("position"), *spec.content
        )

    table = Table(spark, target)
    if not table.exists():
        table.replace(
            tag_phase(build_snapshot_events(source, spec, taken_at), _SNAPSHOT)
        )
    prepare_batch(events, _LOG, table.progress()).write_to(
        table, lambda df: tag_phase(df, _LOG)
    )
    return table


def compact_events(
    spark: SparkSession,
    *,
    events: DataFrame,
    spec: TableSpec,
    horizon: datetime,
    target: str,
) -> Table:
    """Overwrites `target` with the change log, compacting events before `horizon` to the latest one per key."""
    table = Table(spark, target)
    table.replace(compact_log(events, spec, horizon))
    return table


def mirror_source(
    spark: SparkSession,
    *,
    source: DataFrame,
    events: DataFrame,
    spec: TableSpec,
    mirror: str,
    feed: str = "events",
) -> Table:
    """Maintains a replica of the source table: seeds it once, then applies new inserts, updates and deletes.

    `spec` is keyed by the source id. `last_seq` is the sequence number of the event that last wrote a row.
    """
    table = Table(spark, mirror, spec.key, spec.key)
    if not table.exists():
        table.replace(
            source.select(*spec.names, lit(None).cast("bigint").alias("last_seq"))
        )

    def build_changes(df: DataFrame) -> DataFrame:
        latest = get_latest_events(df, spec)
        return latest.select(
            *spec.names,
            col("seq").alias("last_seq"),
            (col("op") == DELETE).alias(DELETED),
        )

    prepare_batch(events, feed, table.progress()).write_to(table, build_changes)
    return table
