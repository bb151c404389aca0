"""Loads a history as an SCD Type 2 dimension with surrogate keys, and maintains a fact table's foreign keys to it.

The dimension is committed first and its rows are never deleted, so referential integrity holds even after a failed
load. The fact table records the last dimension commit it processed and resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from pastward.functions.time import to_micros
from pastward.operators.constraints import cast_to_schema
from pastward.operators.grouping import (
    join_lookup,
    build_key_filter,
    build_bloom_filter,
)
from pastward.operators.intervals import Intervals, join_best_covering
from pastward.operators.timeline import row_number, scan
from pastward.session import materialize
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.spec import END, START, TableSpec
from pastward.streaming.facts import FactColumns

VERSION_KEY = "version_key"
UNKNOWN_MEMBER = 0
# The dimension commit number in which a row last changed.
CHANGED_IN = "changed_in"
# Soft-delete flag for a version removed from the history, e.g. by a rollback. It keeps its surrogate key, but facts
# no longer reference it.
RETIRED = "retired"

_DIMENSION = "dimension"


def _unknown_member_row(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_exprs = (
        f"cast(null AS {data_type}) AS `{name}`"
        for name, data_type in spec.history_types.items()
    )
    metadata_exprs = (f"false AS {RETIRED}", f"0L AS {CHANGED_IN}")
    return spark.range(0, 1, 1, 1).selectExpr(
        f"{UNKNOWN_MEMBER}L AS {VERSION_KEY}", *null_exprs, *metadata_exprs
    )


def _get_changed_members(
    members: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Returns the new, updated and retired versions. Only new versions have a null surrogate key.

    A version that starts after every stored version must be new, so it bypasses the comparison join and its shuffle.
    """
    join_keys = list(spec.primary_key)
    old = col("_old")
    new = col("_new")
    value_cols = [name for name in spec.history_types if name not in join_keys]
    existing = members.filter(col(VERSION_KEY) != UNKNOWN_MEMBER)
    existing = existing.select(
        *join_keys, VERSION_KEY, struct(*value_cols, RETIRED).alias("_old")
    )
    incoming = history.select(
        *join_keys, struct(*value_cols, lit(False).alias(RETIRED)).alias("_new")
    )
    (max_start_us,) = existing.agg(to_micros(F.max(START))).first()
    is_newer = (
        lit(True)
        if max_start_us is None
        else (to_micros(START) > max_start_us).eqNullSafe(True)
    )
    inserts = incoming.filter(is_newer).select(
        lit(None).cast("bigint").alias(VERSION_KEY), *join_keys, "_new.*"
    )
    joined = existing.join(incoming.filter(~is_newer), join_keys, "full")
    joined = joined.withColumn("_new", coalesce(new, old.withField(RETIRED, lit(True))))
    return (
        joined.filter(~new.eqNullSafe(old))
        .select(VERSION_KEY, *join_keys, "_new.*")
        .union(inserts)
    )


def load_dimension(
    spark: SparkSession, *, history: DataFrame, spec: TableSpec, dimension: str
) -> Table:
    """Upserts new and updated versions from the full `history`, and soft-deletes versions no longer in it.

    A version's `version_key` is stable, even when it is closed or replaced. New versions get sequential keys.
    Key 0 is the unknown member, whose history columns are null.
    """
    table = Table(spark, dimension, (VERSION_KEY,), spec.history_key)
    if not table.exists():
        table.write(_unknown_member_row(spark, spec))
    version = table.version()
    changes = materialize(
        _get_changed_members(table.read(version), cast_to_schema(history, spec), spec)
    )
    num_changes, num_updates = changes.agg(count("*"), count(VERSION_KEY)).first()
    if num_changes:
        max_key = table.progress().offset(VERSION_KEY) or UNKNOWN_MEMBER
        is_new = col(VERSION_KEY).isNull()
        numbered = scan(
            changes.filter(is_new).withColumn("_all", lit(0)),
            ["_all"],
            spec.primary_key,
            _n=row_number(),
        )
        inserts = numbered.withColumn(VERSION_KEY, col("_n") + max_key).select(
            *changes.columns
        )
        upserts = (
            changes.filter(~is_new)
            .union(inserts)
            .withColumn(CHANGED_IN, lit(version + 1).cast("bigint"))
        )
        table.write(
            upserts,
            Progress({VERSION_KEY: {"0": max_key + num_changes - num_updates}}),
            based_on=version,
        )
    return table


def _get_affected_facts(
    facts: DataFrame, changed_members: DataFrame, time_col: str, spec: TableSpec
) -> DataFrame:
    """Returns stored facts with an event time at or after the start of their key's earliest changed version."""
    earliest_changes = materialize(
        changed_members.groupBy(*spec.history_key).agg(F.min(START).alias("_since"))
    )
    candidates = join_lookup(facts, earliest_changes, spec.history_key, sized_by=facts)
    return candidates.filter(col(time_col) >= col("_since")).drop("_since")


def load_facts(
    spark: SparkSession,
    *,
    facts: DataFrame,
    columns: FactColumns,
    spec: TableSpec,
    dimension: str,
    target: str,
) -> Table:
    """Inserts new facts into `target` and re-keys existing facts whose dimension version changed, in one commit.

    A fact references the latest version of its key that was valid at its event time, or else the unknown member.
    Rows with the same id are assumed to be duplicates. Only facts whose `version_key` changes are rewritten.
    """
    dim_table = Table(spark, dimension)
    fact_table = columns.table(spark, target)
    dim_version = dim_table.version()
    fact_version = fact_table.version()
    synced_dim_version = fact_table.progress().offset(_DIMENSION)
    members = dim_table.read(dim_version)
    pending = facts.distinct().withColumn("_former", lit(None).cast("bigint"))
    if fact_version is not None:
        existing = fact_table.read(fact_version).withColumnRenamed(
            VERSION_KEY, "_former"
        )
        pending = pending.join(existing, columns.id, "left_anti")
        if synced_dim_version < dim_version:
            pending = pending.unionByName(
                _get_affected_facts(
                    existing,
                    members.filter(col(CHANGED_IN) > synced_dim_version),
                    columns.at,
                    spec,
                )
            )
    pending = materialize(pending)
    if synced_dim_version == dim_version and pending.isEmpty():
        return fact_table

    active_members = members.filter(~col(RETIRED)).transform(
        build_key_filter(pending.select(*spec.history_key))
    )
    intervals = Intervals(
        materialize(active_members.select(*spec.primary_key, END, VERSION_KEY))
    )
    joined = join_best_covering(
        pending, columns.at, intervals, spec.history_key, spec.version_order
    )
    upserts = joined.fillna(UNKNOWN_MEMBER, [VERSION_KEY]).filter(
        ~col(VERSION_KEY).eqNullSafe(col("_former"))
    )
    fact_table.write(
        upserts.select(*facts.columns, VERSION_KEY),
        Progress({_DIMENSION: {"0": dim_version}}),
        based_on=fact_version,
    )
    return fact_table


def load_star(
    spark: SparkSession,
    *,
    history: DataFrame,
    facts: DataFrame,
    columns: FactColumns,
    spec: TableSpec,
    dimension: str,
    target: str,
) -> DataFrame:
    """Loads the dimension and then the fact table, and returns all facts joined to the dimension as of this load.

    The load is idempotent and safe to retry after a failure.
    """
    dim_table = load_dimension(spark, history=history, spec=spec, dimension=dimension)
    dim_version = dim_table.version()
    loaded_facts = load_facts(
        spark,
        facts=facts,
        columns=columns,
        spec=spec,
        dimension=dimension,
        target=target,
    ).read()
    members = dim_table.read(
        dim_version, build_bloom_filter(loaded_facts.select(VERSION_KEY))
    )
    return join_lookup(
        loaded_facts,
        members.drop(*spec.history_key),
        [VERSION_KEY],
        sized_by=loaded_facts,
    )
