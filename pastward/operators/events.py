"""Deduplication, compaction and data quality checks for a log of flat change events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from pastward.functions.time import epoch_millis
from pastward.operators.constraints import filter_valid_events
from pastward.operators.grouping import get_latest_per_key
from pastward.operators.timeline import max_before, overall_max, lag_value, scan
from pastward.spec import (
    CAPTURE_ORDER,
    CHANGE_OPS,
    CREATE,
    DELETE,
    SNAPSHOT_READ,
    UPDATE,
    TableSpec,
)


def filter_change_events(events: DataFrame) -> DataFrame:
    """Return the create, update and delete events without validating them."""
    return events.filter(col("op").isin(*CHANGE_OPS))


def deduplicate(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate events, keeping the `seq` of the first delivery and adding a `deliveries` count."""
    deduplicated = events.groupBy(*spec.content).agg(
        F.min("seq").alias("seq"), count("*").alias("deliveries")
    )
    return deduplicated.select("seq", *spec.content, "deliveries")


def deduplicate_within_window(
    messages: DataFrame, seen_messages: DataFrame, window: timedelta
) -> DataFrame:
    """Drop messages that arrive within `window` of the previous message with the same `digest`.

    `seen_messages` holds the `digest`, `seq` and `appended_at` of earlier messages. Null digests are always kept.
    """
    with_digest = messages.filter(col("digest").isNotNull()).withColumn(
        "_new", lit(True)
    )
    combined = with_digest.unionByName(seen_messages, allowMissingColumns=True)
    with_previous = scan(
        combined, ["digest"], ["seq"], _previous=lag_value("appended_at")
    )
    is_duplicate = col("appended_at") <= col("_previous") + lit(window)
    deduplicated = with_previous.filter(
        col("_new") & ~is_duplicate.eqNullSafe(True)
    ).select(*messages.columns)
    return deduplicated.unionByName(messages.filter(col("digest").isNull()))


def build_snapshot_events(
    source: DataFrame, spec: TableSpec, snapshot_time: datetime
) -> DataFrame:
    """The rows of a source table as snapshot reads. Their `seq` is the source id."""
    return source.select(
        col(spec.source_id).cast("bigint").alias("seq"),
        lit(SNAPSHOT_READ).alias("op"),
        *spec.names,
        lit(epoch_millis(snapshot_time)).cast("bigint").alias("ts_ms"),
    )


def compact_log(events: DataFrame, spec: TableSpec, cutoff: datetime) -> DataFrame:
    """Keep all valid events from `cutoff` onwards, plus the latest one per key before it.

    Replaying the compacted log yields the same current versions as replaying the full log.
    """
    valid_events = filter_valid_events(events, spec).select("seq", *spec.content)
    is_before_cutoff = col("ts_ms") < epoch_millis(cutoff)
    return valid_events.filter(~is_before_cutoff).unionByName(
        get_latest_per_key(valid_events.filter(is_before_cutoff), spec.key, ["seq"])
    )


def find_late_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Find changes that arrived after a newer change for the same key, with `late_by_ms` and `redelivered`."""
    changes = filter_change_events(events).select("seq", *spec.content)
    with_high_watermark = scan(changes, spec.key, ["seq"], _reached=max_before("ts_ms"))
    with_previous_delivery = scan(
        with_high_watermark,
        spec.content,
        ["seq"],
        changes,
        _earlier_copy=lag_value("seq"),
    )
    return with_previous_delivery.filter(col("ts_ms") < col("_reached")).select(
        "seq",
        *spec.key,
        "ts_ms",
        (col("_reached") - col("ts_ms")).alias("late_by_ms"),
        col("_earlier_copy").isNotNull().alias("redelivered"),
    )


def find_overwritten_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Find events overwritten by a later version with the same primary key, with `winner_seq` and `value_lost`."""
    values = struct(*spec.attributes)
    version_key = [*spec.identity, "ts_ms"]
    upserts = (
        filter_valid_events(events, spec)
        .filter(col("op") != DELETE)
        .select("seq", *version_key, *spec.attributes)
    )
    with_latest = scan(
        upserts,
        version_key,
        ["seq"],
        events,
        _winner=overall_max(struct("seq", values.alias("kept"))),
    )
    return with_latest.filter(col("seq") != col("_winner.seq")).select(
        *upserts.columns,
        col("_winner.seq").alias("winner_seq"),
        (values != col("_winner.kept")).alias("value_lost"),
    )


def find_sequence_anomalies(
    events: DataFrame, source: DataFrame, row_id: str
) -> DataFrame:
    """Find creates of source rows that already exist, and updates and deletes of rows that do not.

    `source` is the state of the table before the first event in the log.
    """
    changes = (
        filter_change_events(events)
        .filter(col(row_id).isNotNull())
        .select(row_id, "seq", "op")
    )
    combined = changes.unionByName(
        source.select(row_id, lit(CREATE).alias("op")), allowMissingColumns=True
    )
    with_previous = scan(
        combined,
        [row_id],
        ["seq"],
        _previous_op=lag_value("op"),
        previous_seq=lag_value("seq"),
    )
    row_exists = col("_previous_op").isin(CREATE, UPDATE).eqNullSafe(True)
    anomaly = (
        when(row_exists & (col("op") == CREATE), "create_twice")
        .when(~row_exists & (col("op") == UPDATE), "orphan_update")
        .when(~row_exists & (col("op") == DELETE), "orphan_delete")
    )
    return with_previous.filter(anomaly.isNotNull()).select(
        "seq", row_id, anomaly.alias("anomaly"), "previous_seq"
    )


def find_before_image_mismatches(
    changes: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Find typed envelopes whose `before` image differs from their key's previous `after` image in capture order.

    A mismatch suggests that an intermediate change was lost. `fields` lists the columns that differ. Redelivered
    envelopes are deduplicated, and the comparison is skipped when either image is missing.
    """
    supported_events = changes.filter(col("op").isin(*CHANGE_OPS, SNAPSHOT_READ))
    deduplicated = supported_events.groupBy(
        *keys, "op", "ts_ms", "before", "after"
    ).agg(F.min("seq").alias("seq"))
    with_previous = scan(
        deduplicated,
        keys,
        CAPTURE_ORDER,
        supported_events,
        _earlier=lag_value(struct("seq", "after")),
    )
    before = col("before")
    previous_after = col("_earlier.after")
    field_names = changes.schema["after"].dataType.names
    mismatched_fields = array_compact(
        array(
            *(
                when(~before[name].eqNullSafe(previous_after[name]), name)
                for name in field_names
            )
        )
    )
    return with_previous.filter(before != previous_after).select(
        "seq",
        *keys,
        col("_earlier.seq").alias("previous_seq"),
        array_join(mismatched_fields, ",").alias("fields"),
    )


def explode_field_changes(changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Explode updates with typed `before` and `after` images into one row per changed field, with string values."""

    def to_string(value: Column, is_nested: bool) -> Column:
        return to_json(value) if is_nested else value.cast("string")

    field_changes = []
    for field in changes.schema["after"].dataType:
        old = col("before")[field.name]
        new = col("after")[field.name]
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        field_change = struct(
            lit(field.name).alias("field"),
            to_string(old, is_nested).alias("old_value"),
            to_string(new, is_nested).alias("new_value"),
        )
        field_changes.append(when(~old.eqNullSafe(new), field_change))
    updates = changes.filter(
        (col("op") == UPDATE) & col("before").isNotNull() & col("after").isNotNull()
    )
    exploded = updates.select(
        "seq", *keys, inline(array_compact(array(*field_changes)))
    )
    return exploded.select("seq", "field", *keys, "old_value", "new_value")
