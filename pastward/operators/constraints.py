"""Validation rules for change events and history rows.

Parquet enforces neither not-null nor length constraints, so they are checked here, before anything is written.
The rules are SQL predicates that never evaluate to null. Streaming jobs apply them to every batch, and Spark parses
one SQL string much faster than Python can build the same expression through the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, concat, expr, lit

from pastward.functions.time import FIRST_MS, LAST_MS
from pastward.spec import CURRENT, DELETE, OP_TYPE, TableSpec

SKIPPED_OP = "skipped_op"

# Maps each rule name, in order of precedence, to the predicate that is true when the rule is violated.
Rules = dict[str, str]


def _not_null_rules(*names: str) -> Rules:
    return {f"null_{name}": f"`{name}` IS NULL" for name in names}


def _max_length_rule(name: str, max_length: int) -> Rules:
    # Counting code points is slow, so skip it when the byte length is already within the limit.
    too_long = (
        f"octet_length(`{name}`) > {max_length} AND length(`{name}`) > {max_length}"
    )
    return {f"{name}_too_long": f"`{name}` IS NOT NULL AND {too_long}"}


def _attribute_rules(spec: TableSpec) -> Rules:
    fields = [field for field in spec.fields if field.name in spec.attributes]
    rules = _not_null_rules(*(field.name for field in fields if field.not_null))
    for field in fields:
        if field.max_length is not None:
            rules |= _max_length_rule(field.name, field.max_length)
    return rules


def _event_rules(spec: TableSpec) -> Rules:
    known_ops = ", ".join(f"'{op}'" for op in (*spec.open_ops, DELETE))
    upsert_rules = _not_null_rules(
        *(name for name in spec.identity if name not in spec.key)
    ) | _attribute_rules(spec)
    return {
        SKIPPED_OP: f"op IS NULL OR op NOT IN ({known_ops})",
        **_not_null_rules(*spec.key),
        **{
            name: f"op <> '{DELETE}' AND {predicate}"
            for name, predicate in upsert_rules.items()
        },
        "bad_ts_ms": f"ts_ms IS NULL OR ts_ms < {FIRST_MS} OR ts_ms > {LAST_MS}",
    }


def _first_violated_rule(rules: Rules) -> Column:
    return expr(
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN '{name}'" for name, predicate in rules.items()
        )
        + " END"
    )


def event_reject_reason(spec: TableSpec) -> Column:
    """Return the reason an event is skipped or rejected, or null if it is valid."""
    return _first_violated_rule(_event_rules(spec))


def filter_valid_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the events that pass validation. Deletes only require a key and a timestamp."""
    return events.filter(
        " AND ".join(f"NOT ({predicate})" for predicate in _event_rules(spec).values())
    )


def filter_rejected_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the events that fail validation, with a `reason` column."""
    return events.withColumn("reason", event_reject_reason(spec)).filter(
        col("reason").isNotNull()
    )


def constraint_violation(spec: TableSpec) -> Column:
    """Return the first not-null or length constraint that a history row violates, or null if there is none."""
    not_null_rules = _not_null_rules(*spec.primary_key, CURRENT, OP_TYPE)
    return _first_violated_rule(
        not_null_rules | _attribute_rules(spec) | _max_length_rule(OP_TYPE, 1)
    )


def cast_to_schema(
    history: DataFrame, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    """Cast and order the history columns to match the spec, then append `extra_columns` unchanged."""
    casts = (
        f"cast(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in spec.history_types.items()
    )
    return history.selectExpr(*casts, *extra_columns)


def enforce_constraints(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows to the declared schema. Evaluating a row that violates a constraint fails the job."""
    violation = constraint_violation(spec)
    assertion = assert_true(
        violation.isNull(), concat(lit("history constraint broken: "), violation)
    )
    return cast_to_schema(history.filter(assertion.isNull()), spec)
