"""Helpers for Spark sessions and the shared directory that stores intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this setting, even a tiny cached batch keeps all its shuffle partitions and writes one file for each.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_SETTINGS_LOCK = threading.RLock()

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # One micro-batch generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. No operator depends on these defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark setting for a short block. A stream started in the block keeps its own copy of the value."""
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            spark.conf.set(setting, original_value)


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="pastward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary directory is used until the process exits.
    """
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _get_temp_dir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the tables and checkpoints of one run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_work_paths(spark: SparkSession, prefix: str, *subdirs: str) -> dict[str, str]:
    """Map each of `subdirs` to a path under one new work directory, to pass to a job as keyword arguments."""
    work_dir = new_work_dir(spark, prefix)
    return {subdir: f"{work_dir}/{subdir}" for subdir in subdirs}


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given DDL column types that the optimizer recognizes as empty."""
    null_exprs = (
        f"cast(null AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they are computed once and survive executor loss.

    Unlike a checkpoint, Parquet files support column pruning and give the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for a block that reads them several times. Partitions lost with an executor are recomputed."""
    with overridden(rows.sparkSession, _COALESCE_CACHED, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
