"""Parses Debezium-style change envelopes: JSON with `op`, `ts_ms`, `source` and the row images `before` and `after`.

A feed has the raw envelope JSON in `value` and its arrival order in `seq`. Each value is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    flatten,
    inline,
    lit,
    map_entries,
    sha2,
    struct,
    transform,
    when,
)

from pastward.functions.comparison import any_of, first_match
from pastward.functions.json import (
    VARIANT_MAP_TYPE,
    evaluate_once,
    exactly,
    json_type,
    leniently,
    parse_object,
)
from pastward.operators.timeline import lag_value, scan
from pastward.session import materialize
from pastward.spec import CHANGE_OPS, DELETE, SNAPSHOT_READ, UPDATE, Field, TableSpec

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"
UNKNOWN = "unknown"

_SOURCE_SCHEMA = "source:struct<db:variant,`table`:variant>"


def _parse_envelopes(feed: DataFrame, spec: TableSpec, repair: bool) -> DataFrame:
    former_names = [
        field.former_name for field in spec.fields if repair and field.former_name
    ]
    image_schema = (
        "struct<"
        + ",".join(f"`{name}`:variant" for name in (*spec.names, *former_names))
        + ">"
    )
    envelope_fields = f"op:variant,ts_ms:variant,before:{image_schema},after:{image_schema},{_SOURCE_SCHEMA}"
    if not repair:
        return parse_object(feed, "value", f"struct<{envelope_fields}>", "_envelope")
    parsed = parse_object(
        feed,
        "value",
        f"struct<{envelope_fields},payload:struct<{envelope_fields}>>",
        "_envelope",
    )
    outer = col("_envelope")
    return parsed.withColumn(
        "_envelope", coalesce(outer["payload"], outer.dropFields("payload"))
    )


def _get_image_field(image: Column, field: Field, repair: bool = False) -> Column:
    if repair and field.former_name:
        return coalesce(image[field.name], image[field.former_name])
    return image[field.name]


def _convert(image: Column, field: Field, repair: bool = False) -> Column:
    convert = exactly if field.optional else leniently
    return convert(_get_image_field(image, field, repair), field.type)


def _source(field_name: str) -> Column:
    return exactly(col("_envelope.source")[field_name], "string")


def read_envelopes(
    feed: DataFrame, spec: TableSpec, repair: bool = False, with_before: bool = False
) -> DataFrame:
    """Parse a batch or streaming feed, adding the event columns, `outcome` and `reject_reason` to each record.

    Envelopes from another database or table are skipped. Deletes use the `before` image, with attributes set to
    null. All other operations use the `after` image.

    Args:
        repair: Also accept envelopes wrapped in `payload`, and images that use the fields' former names.
        with_before: Add the `before` struct, which is null if the envelope has no before image.
    """
    envelope = col("_envelope")
    parsed = evaluate_once(
        _parse_envelopes(feed, spec, repair), op=exactly(envelope["op"], "string")
    )
    is_delete = col("op") == DELETE
    with_image = parsed.withColumn(
        "_image", when(is_delete, envelope["before"]).otherwise(envelope["after"])
    )
    image = col("_image")

    values = {field.name: _convert(image, field, repair) for field in spec.fields}
    values |= {name: when(~is_delete, values[name]) for name in spec.attributes}
    expected_source = {"db": spec.database, "table": spec.table}
    is_other_source = any_of(
        _source(field_name) != name
        for field_name, name in expected_source.items()
        if name is not None
    )
    converted = evaluate_once(
        with_image,
        **values,
        ts_ms=leniently(envelope["ts_ms"], "bigint"),
        _foreign=is_other_source,
    )

    required_fields = [
        field
        for field in spec.fields
        if field.name in spec.attributes and not field.optional
    ]
    reason = first_match(
        [
            (envelope.isNull(), "bad_json"),
            (col("op").isNull(), "bad_op"),
            (col("ts_ms").isNull(), "bad_ts_ms"),
            (image.isNull(), "bad_image"),
            *((col(name).isNull(), f"bad_{name}") for name in spec.identity),
            *(
                (
                    ~is_delete & _get_image_field(image, field, repair).isNull(),
                    f"no_{field.name}",
                )
                for field in required_fields
            ),
        ]
    )
    is_skipped = col("_foreign").eqNullSafe(True)
    extra_columns = [
        when(is_skipped, SKIPPED)
        .when(reason.isNull(), ACCEPTED)
        .otherwise(REJECTED)
        .alias("outcome"),
        when(~is_skipped, reason).alias("reject_reason"),
    ]
    if with_before:
        before = struct(
            *(
                _convert(envelope["before"], field, repair).alias(field.name)
                for field in spec.fields
            )
        )
        extra_columns.append(
            when(envelope["before"].isNotNull(), before).alias("before")
        )
    return converted.select(*feed.columns, *spec.content, *extra_columns)


def accepted(envelopes: DataFrame) -> DataFrame:
    """Return the records that `read_envelopes` parsed into events."""
    return envelopes.filter(col("outcome") == ACCEPTED).drop("outcome", "reject_reason")


def rejected(envelopes: DataFrame) -> DataFrame:
    """Return the records that `read_envelopes` rejected as invalid, excluding those from other tables."""
    return envelopes.filter(col("outcome") == REJECTED).drop("outcome")


def normalize(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a feed of envelopes into flat change events."""
    return accepted(read_envelopes(feed, spec)).select("seq", *spec.content)


def flatten_images(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Flatten typed envelopes, which have top-level key columns and an `after` struct, into change events.

    Records without an `after` image are dropped unless they are deletes.
    """
    is_delete = col("op") == DELETE
    attributes = (
        when(~is_delete, col("after")[name]).alias(name) for name in spec.attributes
    )
    valid_changes = changes.filter(is_delete | col("after").isNotNull())
    return valid_changes.select("seq", "op", *spec.identity, *attributes, "ts_ms")


def _route_columns() -> list[Column]:
    return [
        coalesce(_source(field_name), lit(UNKNOWN)).alias(f"source_{field_name}")
        for field_name in ("db", "table")
    ]


def route(feed: DataFrame) -> DataFrame:
    """Add `source_db`, `source_table` and `op`, each defaulting to "unknown" when missing from the record."""
    parsed = parse_object(
        feed, "value", f"struct<op:variant,{_SOURCE_SCHEMA}>", "_envelope"
    )
    op = coalesce(exactly(col("_envelope.op"), "string"), lit(UNKNOWN))
    return parsed.select(*feed.columns, *_route_columns(), op.alias("op"))


def count_envelopes(envelopes: DataFrame, *group_columns: str) -> DataFrame:
    """Count envelopes by source table and `group_columns`, with the first and last `seq` of each group."""
    return envelopes.groupBy("source_db", "source_table", *group_columns).agg(
        count("*").alias("envelopes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def detect_schema_drift(feed: DataFrame) -> DataFrame:
    """List the field names and JSON types in each table's row images, with the first and last `seq` of each pair."""
    parsed = parse_object(
        feed,
        "value",
        f"struct<before:{VARIANT_MAP_TYPE},after:{VARIANT_MAP_TYPE},{_SOURCE_SCHEMA}>",
        "_envelope",
    )

    def describe_field(entry: Column) -> Column:
        return struct(
            entry["key"].alias("member"), json_type(entry["value"]).alias("json_type")
        )

    image_fields = (
        transform(map_entries(f"_envelope.{image}"), describe_field)
        for image in ("before", "after")
    )
    distinct_fields = array_distinct(flatten(array_compact(array(*image_fields))))
    routed = parsed.select("seq", *_route_columns(), distinct_fields.alias("_members"))
    return count_envelopes(
        routed.select("*", inline("_members")), "member", "json_type"
    )


def compute_capture_lags(feed: DataFrame) -> DataFrame:
    """Return the capture time `ts_ms` and commit-to-capture `lag_ms` for each envelope that has a commit time."""
    parsed = parse_object(
        feed, "value", "struct<ts_ms:variant,source:struct<ts_ms:variant>>", "_envelope"
    )
    timestamps = evaluate_once(
        parsed,
        ts_ms=exactly(col("_envelope.ts_ms"), "bigint"),
        commit_ms=exactly(col("_envelope.source.ts_ms"), "bigint"),
    )
    valid_timestamps = timestamps.filter((col("ts_ms") > 0) & (col("commit_ms") > 0))
    return valid_timestamps.select(
        "ts_ms", (col("ts_ms") - col("commit_ms")).alias("lag_ms")
    )


def detect_lost_changes(
    feed: DataFrame, spec: TableSpec, problem_by_column: dict[str, str]
) -> DataFrame:
    """Find updates and deletes whose `before` image differs from the source row's state after its previous event.

    A mismatch suggests that an intermediate change was not captured. `problem_by_column` maps the columns to compare,
    in order of precedence, to the problem reported when they differ. Redelivered envelopes are deduplicated.
    """
    events = accepted(read_envelopes(feed, spec, with_before=True)).filter(
        col("op").isin(*CHANGE_OPS, SNAPSHOT_READ)
    )
    deduplicated = events.groupBy(
        sha2("value", 256).alias("_text"), *spec.content, "before"
    ).agg(F.min("seq").alias("seq"))
    with_previous = scan(
        materialize(deduplicated.drop("_text")),
        [spec.source_id],
        ["ts_ms", "seq"],
        earlier=lag_value(struct("seq", "op", *problem_by_column)),
    )
    previous = col("earlier")
    before = col("before")
    mismatch_cases = (
        (~before[name].eqNullSafe(previous[name]), problem)
        for name, problem in problem_by_column.items()
    )
    problem = first_match([(previous["op"] == DELETE, "after_delete"), *mismatch_cases])
    candidates = with_previous.filter(
        col("op").isin(UPDATE, DELETE) & previous.isNotNull() & before.isNotNull()
    )
    classified = candidates.select(
        "seq",
        spec.source_id,
        previous["seq"].alias("previous_seq"),
        problem.alias("problem"),
    )
    return classified.filter(col("problem").isNotNull())
