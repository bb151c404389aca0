"""Helpers for running NumPy code on size-limited text batches in Spark tasks, and shared join utilities."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pastward.llm.arrays import offsets_from_sizes

Columns = Mapping[str, object]

# A task's intermediate arrays are a few dozen times the size of the text it is processing.
_SLICE_BYTES = 1 << 21
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BROADCAST_ROWS = 1_000_000

# Per-worker state reused across tasks, keyed by the task function's qualified name.
_worker_cache: dict[str, dict] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run the operators' Python code.

    Limits Arrow batches to a few megabytes unless the session already sets a limit, because Spark's default uses
    on the order of a hundred megabytes of off-heap memory per task. Also adds the package to the `PYTHONPATH` of
    local workers; on a cluster, install it or use `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2 * _SLICE_BYTES))
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), root])
    # Arrow's default allocator would retain freed memory on top of what NumPy's allocator retains.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def _release_free_memory() -> None:
    """Return free memory to the OS: glibc retains fragmented blocks, and a worker lives as long as its executor."""
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def get_worker_cache(func: Callable) -> dict:
    """Return the cache shared by consecutive runs of `func` on this worker. Running another function evicts it."""
    if (cache_key := f"{func.__module__}.{func.__qualname__}") not in _worker_cache:
        _worker_cache.clear()
        _release_free_memory()
    return _worker_cache.setdefault(cache_key, {})


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about two megabytes. Texts are never split, so a long text can exceed that size."""
    starts = offsets_from_sizes(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[
        :-1
    ]
    bounds = [0, *(np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1), len(texts)]
    return (slice(int(start), int(end)) for start, end in zip(bounds, bounds[1:]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of their `text` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )


def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield named arrays matching the DDL schema `columns`."""
    prepare_workers(df.sparkSession)
    schema = _arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_worker_cache(func)
        yield from (_record_batch(result, schema) for result in func(batches))
        _release_free_memory()

    return df.mapInArrow(process_partition, columns)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Apply `func` to each group of rows. The caller is responsible for limiting the group size."""
    prepare_workers(df.sparkSession)
    schema = _arrow_schema(columns)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_record_batch(func(group), schema)), columns
    )


def map_text(
    spark: SparkSession, text: Column, func: Callable[[pa.Array], Columns], columns: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF and return a struct column with the DDL schema `columns`."""
    prepare_workers(spark)
    schema = _arrow_schema(columns)

    def process_batch(texts: pa.Array) -> pa.Array:
        get_worker_cache(func)
        return _record_batch(func(texts), schema).to_struct_array()

    return arrow_udf(process_batch, StructType.fromDDL(columns))(text.cast("string"))


def with_slicing(
    func: Callable[[pa.Array], Mapping[str, pa.Array]],
) -> Callable[[pa.Array], Columns]:
    """Wrap `func` to process a large batch of texts one slice at a time and concatenate the results."""

    def wrapper(texts: pa.Array) -> Columns:
        results = [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        return {
            name: pa.concat_arrays([result[name] for result in results])
            for name in results[0]
        }

    return wrapper


def select_text_columns(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few rows. Larger ones use a shuffle join."""
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df
