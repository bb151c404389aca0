"""Parses JSON using Spark's variant type, which distinguishes missing object members from null ones.

A member is a variant column: SQL null if the member is missing, or a variant null if it is JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
VARIANT_MAP_TYPE = "map<string,variant>"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Adds expensive columns behind a predicate pushdown barrier, so downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter that it pushes past the projection. It does not
    push a filter past a generator whose output the filter references.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(columns_struct)))


def parse_object(
    rows: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parses the JSON object in `json_col` into `output_col`, cast to the struct or map type `schema`.

    The result is null if the input is null, malformed or not an object. Nested values whose structure does not
    match the schema are also null.
    """
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the input in an array with its hash
    # as a sentinel. The input cannot contain its own hash, so the sentinel is second only after one complete value.
    sentinel = xxhash64(json_col)
    pair = try_parse_json(
        concat(lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = try_variant_get(col(output_col), "$[1]", "bigint") == sentinel
    parsed = evaluate_once(rows, **{output_col: pair})
    typed = evaluate_once(
        parsed, _shaped=when(is_valid, try_variant_get(col(output_col), "$[0]", schema))
    )
    return typed.withColumn(output_col, col("_shaped")).drop("_shaped")


def json_type(member: Column) -> Column:
    """Returns the member's JSON type: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    lookup = create_map(*(lit(item) for pair in type_names.items() for item in pair))
    prefix = substring(schema_of_variant(member), 1, 4)
    return when(
        member.isNotNull(), coalesce(try_element_at(lookup, prefix), lit("number"))
    )


def has_value(member: Column) -> Column:
    return member.isNotNull() & ~is_variant_null(member)


def exactly(member: Column, data_type: str) -> Column:
    """Casts the member to `data_type` if its JSON type matches, else returns null: "7" and 7.0 are not integers."""
    value = try_variant_get(member, "$", data_type)
    if data_type in INTEGER_TYPES:
        return when(schema_of_variant(member) == "BIGINT", value)
    if data_type in ("string", "boolean"):
        return when(schema_of_variant(member) == data_type.upper(), value)
    return value


def leniently(member: Column, data_type: str) -> Column:
    """Coerces the member to `data_type`, returning null if it cannot be converted.

    Integer types also accept fractional numbers (truncated), digit strings and booleans. The string type accepts
    any value, serializing non-strings as compact JSON.
    """
    value = try_variant_get(member, "$", data_type)
    if data_type not in INTEGER_TYPES:
        return value
    is_digits = try_variant_get(member, "$", "string").rlike(r"\A-?[0-9]+\z")
    # The cast would clamp the double 2^63 to the maximum bigint.
    in_range = try_variant_get(member, "$", "double") < 2.0**63
    variant_type = schema_of_variant(member)
    return when(
        when(variant_type == "STRING", is_digits)
        .when(variant_type == "DOUBLE", in_range)
        .otherwise(True),
        value,
    )
