"""Batch jobs for initial and incremental loads of a history table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pastward.jobs.ingest import (
    QUARANTINED,
    Layout,
    apply_batch,
    classify_records,
    create_history,
    quarantine_rows,
)
from pastward.operators.constraints import (
    constraint_violation,
    enforce_constraints,
    cast_to_schema,
)
from pastward.operators.grouping import build_key_filter
from pastward.operators.history import (
    filter_known_ops,
    compute_upserts,
    diff_history,
    fold,
    alias_to_history_columns,
)
from pastward.operators.skew import HotKeys
from pastward.operators.variants import build_event_time_history
from pastward.session import materialize, create_empty_df
from pastward.sources.batches import prepare_batch, open_batch
from pastward.sources.databases import JdbcTable
from pastward.sources.progress import Progress
from pastward.sources.tables import Table, history_table
from pastward.spec import END, TableSpec


@dataclass(frozen=True)
class Backlog:
    """The pending records of one feed. The history table tracks their progress under the name `feed`."""

    feed: str
    records: DataFrame
    layout: Layout = "events"


def seed_history(
    spark: SparkSession, *, rows: DataFrame, spec: TableSpec, history: str
) -> Table:
    """Initialize a history table from existing rows without validating them. This is a no-op if the table exists."""
    table = history_table(spark, history, spec)
    if not table.exists():
        table.replace(cast_to_schema(rows, spec.with_optional(rows.columns)))
    return table


def backfill_history(
    spark: SparkSession,
    *,
    events: DataFrame,
    spec: TableSpec,
    history: str,
    quarantine: str,
    feed: str = "events",
) -> Table:
    """Rebuild the history and quarantine tables from a full change log.

    The table stores the log offsets, so later merges and streams of the same `feed` resume from there.
    """
    table = history_table(spark, history, spec)
    batch = prepare_batch(
        classify_records(events, spec, "events"),
        feed,
        Progress(home=table.progress().home),
    )
    invalid_df = batch.records.filter(col("outcome") == QUARANTINED)
    Table(spark, quarantine).replace(quarantine_rows(invalid_df, feed), batch.progress)
    hot_keys = HotKeys.of(filter_known_ops(events, spec), spec.key)
    table.replace(
        enforce_constraints(fold(events, spec, sized_by=hot_keys), spec),
        batch.progress,
        sized_by=hot_keys,
    )
    return table


def merge_changes(
    spark: SparkSession,
    *,
    records: DataFrame,
    spec: TableSpec,
    history: str,
    quarantine: str,
    feed: str = "events",
    layout: Layout = "events",
) -> Table:
    """Merge a feed's new records into the history in a single commit, skipping those already merged."""
    table = history_table(spark, history, spec)
    quarantine_table = Table(spark, quarantine)
    create_history(table, spec)
    classified_df = classify_records(records, spec, layout)
    if layout == "events":
        # Typed columns are cheaper to re-read than to cache, unlike parsed JSON.
        apply_batch(
            prepare_batch(classified_df, feed, table.progress()),
            table,
            quarantine_table,
            spec,
        )
    else:
        with open_batch(classified_df, feed, table.progress()) as batch:
            apply_batch(batch, table, quarantine_table, spec)
    return table


def catch_up(
    spark: SparkSession,
    *,
    backlogs: Sequence[Backlog],
    spec: TableSpec,
    history: str,
    quarantine: str,
) -> Table:
    """Merge several feeds sequentially. A rerun resumes from the first unmerged feed."""
    for backlog in backlogs:
        merge_changes(
            spark,
            records=backlog.records,
            feed=backlog.feed,
            layout=backlog.layout,
            spec=spec,
            history=history,
            quarantine=quarantine,
        )
    return history_table(spark, history, spec)


def upsert_warehouse(
    spark: SparkSession,
    *,
    events: DataFrame,
    spec: TableSpec,
    warehouse: JdbcTable | str,
) -> DataFrame:
    """Upsert only the new or changed rows into a warehouse table, and return them with their `action`.

    `warehouse` is a database table or the path of a history table. The write is atomic and idempotent. Only rows
    matching the events' keys are fetched. A concurrent commit to a history table raises `CommitConflict`; a database
    table must have no other writer.
    """
    keys_df = filter_known_ops(events, spec).select(
        *alias_to_history_columns(spec, spec.key)
    )
    if isinstance(warehouse, str):
        table = history_table(spark, warehouse, spec)
        version = table.version()
        read_context = nullcontext(table.read(version, build_key_filter(keys_df)))
    else:
        read_context = warehouse.rows_of(keys_df)
    with read_context as rows:
        existing_df = cast_to_schema(rows, spec)
        # The rows are used twice, so materialize them to query the database only once.
        existing_df = (
            existing_df if isinstance(warehouse, str) else materialize(existing_df)
        )
    changes_df = diff_history(
        existing_df,
        cast_to_schema(compute_upserts(existing_df, events, spec), spec),
        spec,
    )
    action = when(col("stored").isNull(), "insert").otherwise("update")
    upserts_df = materialize(
        changes_df.select(*spec.history_types, action.alias("action"))
    )
    if isinstance(warehouse, str):
        table.write(upserts_df.drop("action"), based_on=version)
    else:
        warehouse.upsert(upserts_df.drop("action"), spec.primary_key)
    return upserts_df


def reset_warehouse(
    spark: SparkSession,
    *,
    spec: TableSpec,
    warehouse: JdbcTable | str,
    rows: DataFrame | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Recreate the warehouse's history table, load `rows` if given, and return the new contents.

    `warehouse` is a database table or the path of a history table. All existing data is dropped. Rows that violate
    a constraint are never truncated to fit: they overwrite `quarantine`, each with its `reason`. All other rows are
    loaded unchanged, without validating their intervals or flags.
    """
    valid_df = create_empty_df(spark, spec.history_types)
    if rows is not None:
        if quarantine is None:
            raise ValueError("loading rows needs a quarantine")
        # Materialize before dropping the table, since the rows may be read from it.
        checked_df = materialize(
            cast_to_schema(rows, spec).withColumn("reason", constraint_violation(spec))
        )
        Table(spark, quarantine).replace(checked_df.filter("reason IS NOT NULL"))
        valid_df = checked_df.filter("reason IS NULL").drop("reason")
    if isinstance(warehouse, str):
        table = history_table(spark, warehouse, spec)
        table.replace(valid_df)
        return table.read()
    warehouse.recreate_history(spark, spec)
    if rows is not None:
        warehouse.upsert(valid_df, spec.primary_key)
    return cast_to_schema(warehouse.read(spark), spec)


def correct_late_events(
    spark: SparkSession, *, events: DataFrame, spec: TableSpec, history: str
) -> DataFrame:
    """Correct a history built from `events` in arrival order so that it matches event-time (capture) order.

    Only the corrected rows are written. They are returned with `old_end_ts`, their end time before the correction.
    """
    table = history_table(spark, history, spec)
    version = table.version()
    diff_df = diff_history(
        table.read(version),
        cast_to_schema(build_event_time_history(events, spec), spec),
        spec,
    )
    corrections_df = materialize(
        diff_df.select(*spec.history_types, col("stored")[END].alias("old_end_ts"))
    )
    if not corrections_df.isEmpty():
        table.write(corrections_df.drop("old_end_ts"), based_on=version)
    return corrections_df
