"""Streaming consumers that maintain history tables from a CDC feed.

The history table is the stream's only state. Events are applied in arrival order, and late events are never dropped.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import StreamingQuery

from pastward.functions.comparison import any_of
from pastward.jobs.ingest import (
    QUARANTINED,
    Layout,
    apply_batch,
    classify_records,
    create_history,
    merge_into_history,
    quarantine_records,
)
from pastward.operators.envelopes import UNKNOWN, route
from pastward.session import cached
from pastward.sources.batches import (
    Batch,
    prepare_batch,
    filter_new_records,
    open_batch,
)
from pastward.sources.databases import JdbcTable
from pastward.sources.feeds import Feed
from pastward.sources.progress import Progress
from pastward.sources.tables import Table, history_table
from pastward.spec import TableSpec
from pastward.streaming.runner import split_into_ranges, start_batches

_log = logging.getLogger(__name__)

_PARALLEL_TABLES = 8

BatchObserver = Callable[[Batch, float], None]


class ConsumerHalted(Exception):
    """Raised when a consumer in strict mode encounters a record it cannot decode or store."""


@dataclass(frozen=True)
class _HaltPoint:
    """The first invalid record in a feed partition."""

    partition: int
    seq: int
    reason: str

    def __str__(self) -> str:
        return f"seq {self.seq} of partition {self.partition}: {self.reason}"


def _find_halt_points(batch: Batch) -> list[_HaltPoint]:
    invalid_df = batch.records.filter(col("outcome") == QUARANTINED)
    return [
        _HaltPoint(*row)
        for row in invalid_df.groupBy("partition")
        .agg(F.min("seq"), min_by("reason", "seq"))
        .collect()
    ]


def _truncate_batch(
    batch: Batch, last_seqs: Mapping[int, int], start_progress: Progress
) -> Batch:
    """Truncate each partition listed in `last_seqs` at the given `seq`, inclusive."""
    end_offsets = batch.progress.offsets[batch.feed] | {
        str(partition): seq for partition, seq in last_seqs.items()
    }
    return prepare_batch(
        batch.records.filter(~Progress({batch.feed: end_offsets}).unseen(batch.feed)),
        batch.feed,
        start_progress,
    )


def start_consumer(
    spark: SparkSession,
    *,
    topic: Feed,
    spec: TableSpec,
    history: str,
    quarantine: str,
    checkpoint: str,
    layout: Layout = "messages",
    strict: bool = False,
    warehouse: JdbcTable | None = None,
    interval: str | None = None,
    batch_records: int | None = None,
    observer: BatchObserver | None = None,
    observed: Callable[[], Progress] | None = None,
) -> StreamingQuery:
    """Consume a feed from its earliest record, committing each batch's closed and new versions atomically.

    The history table tracks which records have been applied, so none is applied twice, even with a new checkpoint.
    Optional fields in the spec are added to the history schema when they first have a value.

    Args:
        strict: Quarantine the first invalid record and raise `ConsumerHalted` instead of continuing. A restart
            fails on the same record.
        warehouse: A database table that mirrors the history. Each batch's changes are also upserted into it.
        batch_records: Process a backlog in consecutive ranges of about this many records. A folder feed cannot
            limit its own batch size because its files are unordered. For Kafka, set `maxOffsetsPerTrigger` instead.
        observer: Called after each batch with new records is applied, with the batch and its duration in seconds.
        observed: Returns the observer's progress, so that a batch it missed due to a crash is replayed to it.
    """
    table = history_table(spark, history, spec)
    quarantine_table = Table(spark, quarantine)
    create_history(table, spec)
    get_progress = observed or table.progress

    def halt(batch: Batch, start_progress: Progress) -> None:
        halt_points = _find_halt_points(batch)
        quarantine_records(
            _truncate_batch(
                batch, {h.partition: h.seq for h in halt_points}, start_progress
            ),
            quarantine_table,
        )
        merge_into_history(
            _truncate_batch(
                batch, {h.partition: h.seq - 1 for h in halt_points}, start_progress
            ),
            table,
            spec,
            warehouse,
        )
        raise ConsumerHalted("; ".join(map(str, halt_points)))

    def process_batch(batch_df: DataFrame) -> None:
        start_time = time.monotonic()
        start_progress = get_progress()
        with open_batch(
            classify_records(batch_df, spec, layout), topic, start_progress
        ) as batch:
            if strict and batch.counts[QUARANTINED]:
                halt(batch, start_progress)
            apply_batch(batch, table, quarantine_table, spec, warehouse)
            _log.info("%s: %s", topic.name, dict(batch.counts))
            if observer and batch.counts:
                observer(batch, time.monotonic() - start_time)

    def process_in_ranges(batch_df: DataFrame) -> None:
        new_df = filter_new_records(batch_df, topic, get_progress())
        for range_df in split_into_ranges(
            new_df, "seq", math.ceil(new_df.count() / batch_records)
        ):
            process_batch(range_df)

    return start_batches(
        topic.stream(spark),
        process_in_ranges if batch_records else process_batch,
        checkpoint,
        interval,
    )


def _matches_table(spec: TableSpec, is_default: bool) -> Column:
    """Build a table's routing condition. The default table also accepts envelopes with no database or table name."""
    fallback_names = [UNKNOWN] if is_default else []
    return col("source_db").isin(spec.database, *fallback_names) & col(
        "source_table"
    ).isin(spec.table, *fallback_names)


def start_multi_table_consumer(
    spark: SparkSession,
    *,
    source: Feed,
    specs: Mapping[str, TableSpec],
    folder: str,
    checkpoint: str,
    default: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `folder/history/NAME` and `folder/quarantine/NAME` for each named spec from a shared envelope feed.

    Envelopes that do not specify a source are routed to the spec named by `default`. If there is no default, they
    are written to `folder/unrouted`, as are envelopes for other tables. To backfill a newly added table, start the
    stream with a new checkpoint. Existing tables skip the records they have already applied.
    """
    if incomplete_specs := [
        name for name, spec in specs.items() if None in (spec.database, spec.table)
    ]:
        raise ValueError(
            f"specs in a shared feed need a database and a table: {incomplete_specs}"
        )
    if default is not None and default not in specs:
        raise ValueError(f"the default table {default} is not among the specs")
    routes = {
        name: _matches_table(spec, name == default) for name, spec in specs.items()
    }
    history_tables = {
        name: history_table(spark, f"{folder}/history/{name}", spec)
        for name, spec in specs.items()
    }
    quarantine_tables = {
        name: Table(spark, f"{folder}/quarantine/{name}") for name in specs
    }
    unrouted_table = Table(spark, f"{folder}/unrouted")
    is_routed = any_of(routes.values())
    for name, spec in specs.items():
        create_history(history_tables[name], spec)

    def process_table(batch_df: DataFrame, name: str) -> None:
        table_df = batch_df.filter(routes[name]).select("partition", "seq", "value")
        with open_batch(
            classify_records(table_df, specs[name], "envelopes"),
            source,
            history_tables[name].progress(),
        ) as batch:
            apply_batch(
                batch, history_tables[name], quarantine_tables[name], specs[name]
            )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df), ThreadPoolExecutor(_PARALLEL_TABLES) as pool:
            batch = prepare_batch(batch_df, source, unrouted_table.progress())
            thread_target = inheritable_thread_target(batch_df.sparkSession)(
                process_table
            )
            futures = [pool.submit(thread_target, batch_df, name) for name in specs]
            batch.write_to(unrouted_table, lambda df: df.filter(~is_routed))
            for future in futures:
                future.result()

    envelopes = source.stream(spark).select("partition", "seq", "value")
    return start_batches(route(envelopes), process_batch, checkpoint, interval)
