"""Encodes and decodes the change topic's wire format: a flat JSON object with `op`, the table's fields and `ts_ms`."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    to_json,
    try_element_at,
    when,
)

from pastward.functions.comparison import any_of, first_match
from pastward.functions.json import (
    VARIANT_MAP_TYPE,
    evaluate_once,
    exactly,
    has_value,
    parse_object,
)
from pastward.spec import Field, TableSpec

# Plain values need no JSON parser: strings without escapes, booleans, and integers too short to overflow. The string
# capture group includes the opening quote, so that only null produces an empty group.
_PLAIN_VALUE_PATTERNS = {
    "string": r'("[^"\\\x00-\x1f]{0,4096}+)"',
    "boolean": "(true|false)",
    "int": "(0|-?[1-9][0-9]{0,8}+)",
    "bigint": "(0|-?[1-9][0-9]{0,17}+)",
}
_SEPARATOR = "\x01"


def _wire_fields(spec: TableSpec) -> tuple[Field, ...]:
    return (Field("op"), *spec.fields, Field("ts_ms", "bigint"))


def encode(spec: TableSpec) -> Column:
    """Serialize an event to JSON. Nulls are kept and field order is fixed, so equal events produce identical bytes."""
    members = (col(field.name).alias(field.on_wire) for field in _wire_fields(spec))
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def _extract_plain_fields(fields: Sequence[Field]) -> Column:
    """Extract one token per field from messages in `encode`'s layout with plain values. Others get no `op` token."""
    if not all(
        field.type in _PLAIN_VALUE_PATTERNS
        and re.fullmatch(r"\w+", field.on_wire, re.ASCII)
        for field in fields
    ):
        return lit(None).cast("array<string>")
    members_pattern = ",".join(
        f'"{field.on_wire}":(?:{_PLAIN_VALUE_PATTERNS[field.type]}|null)'
        for field in fields
    )
    replacement = _SEPARATOR.join(f"${group}" for group in range(1, len(fields) + 1))
    # The second alternative matches any other input, leaving every capture group empty.
    delimited = regexp_replace(
        "value", rf"(?s)\A(?:\{{{members_pattern}\}}\z|.*)", replacement
    )
    return split(delimited, _SEPARATOR)


def _parse_plain_value(token: Column, data_type: str) -> Column:
    return when(
        token != "",
        substr(token, lit(2)) if data_type == "string" else token.cast(data_type),
    )


def decode(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a batch or stream of messages, adding the event columns and `reject_reason`.

    Decoding is strict: no unknown fields and no type coercion. Rejected messages have null event columns. Messages
    in the plain format that producers write take a regex fast path, and only the rest go through the JSON parser.
    """
    fields = _wire_fields(spec)
    members = {
        field.name: try_element_at("_members", lit(field.on_wire)) for field in fields
    }
    tokens = [get("_pieces", index) for index in range(len(fields))]
    is_plain = (tokens[0] != "").eqNullSafe(True)
    tokenized = evaluate_once(messages, _pieces=_extract_plain_fields(fields))
    parsed = parse_object(
        tokenized.withColumn("_text", when(~is_plain, col("value"))),
        "_text",
        VARIANT_MAP_TYPE,
        "_members",
    )
    values = {field.name: exactly(members[field.name], field.type) for field in fields}
    for field, token in zip(fields, tokens):
        if field.type in _PLAIN_VALUE_PATTERNS:
            values[field.name] = when(
                is_plain, _parse_plain_value(token, field.type)
            ).otherwise(values[field.name])
    typed = evaluate_once(parsed, **values)

    known_member_count = sum(
        member.isNotNull().cast("int") for member in members.values()
    )
    reason = first_match(
        [
            (~is_plain & col("_members").isNull(), "bad_json"),
            (~is_plain & (size("_members") > known_member_count), "unknown_member"),
            (
                any_of(
                    col(name).isNull() & has_value(member)
                    for name, member in members.items()
                ),
                "wrong_type",
            ),
            (
                any_of(col(name).isNull() for name in ("op", *spec.key, "ts_ms")),
                "missing_field",
            ),
        ]
    )
    is_valid = col("reject_reason").isNull()
    event_cols = (when(is_valid, col(name)).alias(name) for name in spec.content)
    return evaluate_once(typed, reject_reason=reason).select(
        *messages.columns, *event_cols, "reject_reason"
    )


def decode_or_fail(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode `messages` into events. Evaluating an invalid message fails the job with its `seq` and reject reason."""
    error_message = format_string(
        "message %d cannot be decoded: %s", "seq", "reject_reason"
    )
    assertion = assert_true(col("reject_reason").isNull(), error_message)
    return (
        decode(messages, spec).filter(assertion.isNull()).select("seq", *spec.content)
    )
