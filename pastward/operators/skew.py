"""Detects hot keys, which have too many rows for one task, and spreads their rows across multiple tasks.

Key sizes are estimated from a small sample. The sample only affects load balancing: results never depend on which
keys are detected or where they are split. The data collected to the driver is bounded by the number of shuffle
partitions, regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

HOT_KEY_ROWS = "spark.pastward.hotKeyRows"
SALT = "_salt"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4
# Salted keys are hash-partitioned, so the load is only balanced if each task receives many salt values.
_SALTS_PER_TASK = 16
_SEED = 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_skew_settings(spark: SparkSession) -> tuple[int, int]:
    """Return the row count a key must exceed to be considered hot, and the number of shuffle partitions."""
    return int(
        spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
    ), get_shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table, each with more rows than an average shuffle partition.

    Attributes:
        table: The DataFrame that was sampled.
        keys: The key columns.
        sizes: The estimated row count of each hot key, indexed by key hash.
        rows: The estimated total row count.
    """

    table: DataFrame
    keys: tuple[str, ...]
    sizes: dict[int, float]
    rows: float

    @classmethod
    def of(
        cls, source: SkewSource, keys: Sequence[str], max_rows: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling, or reuse an existing `HotKeys`. The result is falsy if no key is hot.

        `max_rows` is an upper bound on the row count. Sampling is skipped if it is too low for any key to be hot.
        """
        if isinstance(source, HotKeys):
            return replace(source, keys=tuple(keys))
        threshold, num_partitions = _get_skew_settings(source.sparkSession)
        if max_rows is not None and max_rows <= threshold:
            return cls(source, tuple(keys), {}, max_rows)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        hashes = (
            source.select(*keys)
            .sample(fraction, _SEED)
            .select(xxhash64(*keys).alias("hash"))
        )
        top_counts = (
            hashes.rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(num_partitions + 1)
        )
        sizes = {row["hash"]: row["count"] / fraction for row in top_counts}
        total_rows = sizes.pop(None, 0)
        hot_sizes = {
            key_hash: size
            for key_hash, size in sizes.items()
            if size > max(threshold, total_rows / num_partitions)
        }
        return cls(source, tuple(keys), hot_sizes, total_rows)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.sizes)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column that splits each hot key and is 0 for other keys. It is deterministic across retries."""
        hashable_columns = (
            f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type
        )
        return df.withColumn(SALT, pmod(F.hash(*hashable_columns), self._salts))

    def replicated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per `_salt` value of its key."""
        return lookup.withColumn(SALT, explode(sequence(lit(0), self._salts - 1)))

    @property
    def _salts(self) -> Column:
        """The salt count for a row's key. Hot keys share a fixed per-task budget in proportion to their size."""
        rows_per_salt = sum(self.sizes.values()) / (
            _SALTS_PER_TASK * get_shuffle_partitions(self.table.sparkSession)
        )
        salt_counts = ", ".join(
            f"{key_hash}L, {math.ceil(size / rows_per_salt)}"
            for key_hash, size in self.sizes.items()
        )
        # Cast to the sampled key types, because equal values of different types hash differently.
        typed_keys = (
            col(field.name).cast(field.dataType)
            for field in self.table.select(*self.keys).schema
        )
        return coalesce(
            try_element_at(expr(f"map({salt_counts})"), xxhash64(*typed_keys)), lit(1)
        )

    def sliced(
        self, df: DataFrame, order_by: Sequence[str], slice_col: str
    ) -> DataFrame:
        """Add `slice_col`, a slice ID that splits hot keys into even `order_by` ranges and is 0 for other keys.

        The ID is found by binary search. Each step is a projection, which supports codegen, unlike an array fold.
        """
        sort_key = struct(xxhash64(*self.keys).alias("_hash"), *order_by)
        boundaries, num_boundaries = self._cuts(
            self.table.filter(self.is_hot).select(sort_key.alias("place"))
        )
        sort_key_col = f"{slice_col}_place"
        df = df.withColumns(
            {sort_key_col: when(self.is_hot, sort_key), slice_col: lit(0)}
        )
        for bit in reversed(range(num_boundaries.bit_length())):
            reaches_boundary = try_element_at(
                boundaries, col(slice_col) + (1 << bit)
            ) <= col(sort_key_col)
            df = df.withColumn(
                slice_col,
                col(slice_col) + when(reaches_boundary, 1 << bit).otherwise(0),
            )
        return df.drop(sort_key_col)

    def _cuts(self, sort_keys: DataFrame) -> tuple[Column, int]:
        """Return a sorted array of range boundaries that split the hot rows into even slices, and its length.

        The array is a literal, so all tasks and retries use the same boundaries.
        """
        threshold, num_partitions = _get_skew_settings(sort_keys.sparkSession)
        max_slices = _SLICES_PER_TASK * num_partitions
        rows_per_slice = max(1.0, threshold / 4, sum(self.sizes.values()) / max_slices)
        fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
        stride = round(rows_per_slice * fraction)
        sample = sort_keys.sample(fraction, _SEED).limit(2 * max_slices * stride)
        boundaries = F.filter(
            sort_array(collect_list("place")),
            lambda _, index: index % stride == stride - 1,
        )
        boundaries_json, count = sample.agg(
            to_json(boundaries), F.size(boundaries)
        ).first()
        return (
            from_json(
                lit(boundaries_json),
                f"array<{sort_keys.schema['place'].dataType.simpleString()}>",
            ),
            count,
        )


# A DataFrame to sample for hot keys, or the result of an earlier sample.
SkewSource = DataFrame | HotKeys


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    sized_by: SkewSource,
    num_partitions: int | None = None,
) -> DataFrame:
    """Hash-partition `df` by key, using `salt_cols` to salt the keys that are hot in `sized_by`.

    If there are no hot keys and `df` is already partitioned by key, Spark skips the shuffle.
    """
    hot_keys = HotKeys.of(sized_by, keys)
    partition_cols = (
        [*keys, when(hot_keys.is_hot, xxhash64(*salt_cols))] if hot_keys else keys
    )
    return (
        df.repartition(num_partitions, *partition_cols)
        if num_partitions
        else df.repartition(*partition_cols)
    )
