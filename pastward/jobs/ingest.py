"""History table ingestion logic shared by batch and streaming jobs."""

from __future__ import annotations

from contextlib import nullcontext
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from pastward.operators.constraints import (
    SKIPPED_OP,
    cast_to_schema,
    event_reject_reason,
    filter_valid_events,
)
from pastward.operators.envelopes import SKIPPED, read_envelopes
from pastward.operators.grouping import build_key_filter
from pastward.operators.history import compute_upserts, alias_to_history_columns
from pastward.operators.wire import decode
from pastward.session import cached, create_empty_df
from pastward.sources.batches import Batch
from pastward.sources.databases import JdbcTable
from pastward.sources.progress import Progress
from pastward.sources.tables import SETTLED, Table, read_current
from pastward.spec import TableSpec

# Record format of a feed: typed change events, wire messages, or raw change envelopes.
Layout = Literal["events", "messages", "envelopes"]

APPLIED = "applied"
IGNORED = "ignored"
QUARANTINED = "quarantined"


def _read(records: DataFrame, spec: TableSpec, layout: Layout) -> DataFrame:
    """Parse records into event columns, with a `reject_reason` and the record text in `value`.

    `op` is null for records that do not produce an event for the spec's table.
    """
    if layout == "events":
        record_json = to_json(struct(*spec.content), {"ignoreNullFields": "false"})
        return records.withColumns(
            {"value": record_json, "reject_reason": lit(None).cast("string")}
        )
    if layout == "messages":
        return decode(records, spec)
    if layout == "envelopes":
        has_event = (col("outcome") != SKIPPED) & col("reject_reason").isNull()
        return read_envelopes(records, spec).withColumn(
            "op", when(has_event, col("op"))
        )
    raise ValueError(f"unknown record layout: {layout}")


def classify_records(records: DataFrame, spec: TableSpec, layout: Layout) -> DataFrame:
    """Parse feed records into events with an `outcome`, plus `reason` and `record` for quarantined ones.

    Records from other tables and operations the history does not track are ignored. Records that cannot be parsed
    or would violate a constraint are quarantined. The remaining valid events are applied.
    """
    validated_df = _read(records, spec, layout).withColumn(
        "reason", coalesce("reject_reason", event_reject_reason(spec))
    )
    reason = col("reason")
    is_invalid = reason != SKIPPED_OP
    return validated_df.select(
        *(
            name
            for name in ("partition", "seq", "appended_at")
            if name in records.columns
        ),
        *spec.content,
        when(reason.isNull(), APPLIED)
        .when(is_invalid, QUARANTINED)
        .otherwise(IGNORED)
        .alias("outcome"),
        when(is_invalid, reason).alias("reason"),
        when(is_invalid, col("value")).alias("record"),
    )


def quarantine_rows(records: DataFrame, feed: str) -> DataFrame:
    """Project records classified as invalid onto the quarantine table schema."""
    return records.select(
        lit(feed).alias("feed"), "partition", "seq", "reason", "record"
    )


def quarantine_records(batch: Batch, quarantine: Table) -> None:
    """Append a batch's invalid records to the quarantine table."""
    batch.set_aside(
        QUARANTINED, quarantine, lambda records: quarantine_rows(records, batch.feed)
    )


def create_history(history: Table, spec: TableSpec) -> None:
    """Create an empty history table, without the spec's optional fields, if it does not exist."""
    history.create(create_empty_df(history.spark, spec.with_optional(()).history_types))


def _get_effective_spec(
    events: DataFrame, existing_columns: list[str], spec: TableSpec
) -> TableSpec:
    """Return the spec with only the optional fields that exist in the table or are non-null in a valid event."""
    missing_columns = [
        field.name
        for field in spec.fields
        if field.optional and field.name not in existing_columns
    ]
    counts = (
        filter_valid_events(events, spec)
        .agg(*(F.count(name) for name in missing_columns))
        .first()
        if missing_columns
        else ()
    )
    return spec.with_optional(
        [
            *existing_columns,
            *(name for name, count in zip(missing_columns, counts) if count),
        ]
    )


def merge_events(
    events: DataFrame,
    count: int,
    history: Table,
    version: int | None,
    spec: TableSpec,
    progress: Progress,
    warehouse: JdbcTable | None = None,
) -> None:
    """Merge events into the given history `version`, committing the closed and opened rows atomically.

    `count` is an upper bound on the number of events. If a `warehouse` is given, the same rows are upserted there
    first. If the job fails between the two writes, the retry repeats the upsert.
    """
    keys_df = filter_valid_events(events, spec).select(
        *alias_to_history_columns(spec, spec.key)
    )
    existing_df = read_current(history, version, build_key_filter(keys_df, count))
    spec = _get_effective_spec(events, existing_df.columns, spec)
    if unknown_columns := set(existing_df.columns) - set(spec.history_types):
        raise ValueError(
            f"{history.path} has columns that the spec lacks: {sorted(unknown_columns)}"
        )
    upserts_df = cast_to_schema(
        compute_upserts(existing_df, events, spec, SETTLED, count), spec, SETTLED
    )
    with cached(upserts_df) if warehouse else nullcontext():
        if warehouse:
            warehouse.upsert(upserts_df.drop(SETTLED), spec.primary_key)
        history.write(upserts_df, progress, based_on=version)


def merge_into_history(
    batch: Batch, history: Table, spec: TableSpec, warehouse: JdbcTable | None = None
) -> None:
    """Merge the batch's classified records that have not been applied to the history yet."""
    version = history.version()
    events = batch.unseen_by(history)
    if events is not None:
        merge_events(
            events, batch.size, history, version, spec, batch.progress, warehouse
        )


def apply_batch(
    batch: Batch,
    history: Table,
    quarantine: Table,
    spec: TableSpec,
    warehouse: JdbcTable | None = None,
) -> None:
    """Quarantine a batch's invalid records and merge the rest. The history table is written last."""
    quarantine_records(batch, quarantine)
    merge_into_history(batch, history, spec, warehouse)
