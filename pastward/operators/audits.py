"""Data quality checks that find invalid or missing rows in a history table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from pastward.functions.comparison import is_nonempty_interval, first_match
from pastward.operators.constraints import constraint_violation
from pastward.operators.grouping import anti_join
from pastward.operators.history import alias_to_history_columns
from pastward.operators.lookups import filter_current
from pastward.operators.timeline import lead_value, max_before, running_max, scan, total
from pastward.spec import CURRENT, END, SOURCE_ID, START, TableSpec


def _reach() -> Column:
    """Return a version's end as a struct that sorts open-ended versions last."""
    return struct(col(END).isNull().alias("open"), col(END).alias("end"))


def find_integrity_violations(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary key and `violation` for each history integrity rule that a row violates.

    With versions ordered by start, one overlaps another if and only if an earlier version ends after its start or
    the next version starts before its end, so no self-join is needed.
    """
    versions = history.select(
        *spec.primary_key, END, CURRENT, is_nonempty_interval().alias("_valid")
    )
    scanned = scan(
        versions,
        spec.history_key,
        ["_valid", *spec.version_order],
        _earlier=max_before(when(col("_valid"), _reach())),
        _next_start=lead_value(START),
        _current_rows=total(col(CURRENT).cast("int")),
    )
    start = col(START)
    end = col(END)
    is_current = col(CURRENT)
    overlaps_previous = col("_earlier.open") | (col("_earlier.end") > start)
    overlaps_next = col("_next_start").isNotNull() & (
        end.isNull() | (col("_next_start") < end)
    )
    rules = {
        "inverted": end < start,
        "zero_length": end == start,
        "flag_mismatch": is_current != end.isNull(),
        "multiple_current": is_current & (col("_current_rows") > 1),
        "overlap": col("_valid") & (overlaps_previous | overlaps_next),
    }
    violations = array_compact(
        array(*(when(rule, name) for name, rule in rules.items()))
    )
    return scanned.select(*spec.primary_key, explode(violations).alias("violation"))


def find_constraint_violations(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary key and `violation` for duplicate keys and for not-null or length constraint violations."""
    by_key = history.groupBy(*spec.primary_key).agg(
        count("*").alias("rows"), F.min(constraint_violation(spec)).alias("broken")
    )
    violation = when(col("rows") > 1, "duplicate_key").otherwise(col("broken"))
    return by_key.filter(violation.isNotNull()).select(
        *spec.primary_key, violation.alias("violation")
    )


def find_validity_gaps(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the intervals after a key's first version with no valid version. `gap_end` is null for open-ended gaps."""
    versions = history.filter(is_nonempty_interval()).select(*spec.primary_key, END)
    scanned = scan(
        versions,
        spec.history_key,
        spec.version_order,
        _reach=running_max(_reach()),
        gap_end=lead_value(START),
    )
    has_gap = ~col("_reach.open") & (
        col("gap_end").isNull() | (col("_reach.end") < col("gap_end"))
    )
    return scanned.filter(has_gap).select(
        *spec.history_key, col("_reach.end").alias("gap_start"), "gap_end"
    )


def find_source_mismatches(
    history: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    problem_labels: Mapping[str, str],
) -> DataFrame:
    """Reconcile current rows with the source table and return the key, `source_id` and `problem` of each mismatch.

    `problem_labels` maps columns, in order of precedence, to the problem reported when they differ. The entry for the
    source id applies when the source has no matching row. Keys with no current row are `no_current_version`.
    """
    current_rows = filter_current(history)
    source_rows = source.select(
        col(spec.source_id).alias(SOURCE_ID), struct(*spec.names).alias("_source")
    )
    problem = first_match(
        (~col(spec.stored_name(name)).eqNullSafe(col("_source")[name]), label)
        for name, label in problem_labels.items()
    )
    compared = current_rows.join(source_rows, SOURCE_ID, "left").select(
        *spec.history_key, SOURCE_ID, problem.alias("problem")
    )
    missing = anti_join(
        source.select(*alias_to_history_columns(spec, spec.identity)),
        current_rows,
        spec.history_key,
    )
    return (
        compared.filter(col("problem").isNotNull())
        .distinct()
        .unionByName(missing.withColumn("problem", lit("no_current_version")))
    )
