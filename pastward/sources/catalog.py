"""Publishes a history table to the Spark catalog for SQL access and shuffle-free joins on the business key."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pastward.operators.constraints import enforce_constraints
from pastward.operators.skew import repartition_with_salt
from pastward.spec import TableSpec


def _listed(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def history_ddl(name: str, spec: TableSpec, buckets: int, location: str) -> str:
    """Return the DDL for a history table bucketed by business key and sorted for lookups."""
    varchar_types = {
        spec.stored_name(f.name): f"varchar({f.max_length})"
        for f in spec.fields
        if f.max_length
    }
    columns = ", ".join(
        f"`{column}` {data_type}"
        for column, data_type in (spec.history_types | varchar_types).items()
    )
    return (
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({_listed(spec.history_key)}) "
        f"SORTED BY ({_listed(spec.history_key + spec.version_order)}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def publish_history(
    spark: SparkSession,
    *,
    history: DataFrame,
    name: str,
    spec: TableSpec,
    buckets: int,
    location: str,
    rows_per_task: int = 5_000_000,
) -> None:
    """Drop and recreate the catalog table `name` from `history`, in a new directory under `location`.

    Rows are loaded into a staging table first, so a failed load leaves the existing table intact. The previous
    table's data files are not deleted. `rows_per_task` determines the number of write tasks per bucket.
    """
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is not an external table, so dropping it would remove its data"
        )
    load_id = uuid.uuid4().hex[:12]
    staging_table = f"{name}_{load_id}"
    spark.sql(history_ddl(staging_table, spec, buckets, f"{location}/{load_id}"))
    try:
        # Bucketing and repartitioning use the same hash. When the task count is a multiple of the bucket count,
        # each task writes to a single bucket, except for rows with salted hot keys.
        num_tasks = buckets * max(
            1, math.ceil(history.count() / (buckets * rows_per_task))
        )
        df = repartition_with_salt(
            enforce_constraints(history, spec),
            spec.history_key,
            spec.primary_key,
            history,
            num_tasks,
        )
        df.write.insertInto(staging_table)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
