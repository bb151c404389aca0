"""Hash bucketing by business key, which lets readers prune a table's files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from pastward.operators.skew import HotKeys, get_shuffle_partitions

BUCKET = "_bucket"

_ROWS_PER_BUCKET = 4_000_000
_MAX_BUCKETS = 4096
_PARTS_PER_TASK = 4


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that readers compute the same bucket regardless of integer width."""
    return xxhash64(*(col(name).cast("string") for name in keys))


def bucket_count(row_count: float, min_buckets: int) -> int:
    """Return the number of buckets for a table, targeting a few million rows per bucket."""
    return max(min_buckets, min(math.ceil(row_count / _ROWS_PER_BUCKET), _MAX_BUCKETS))


def bucket_part(hot_keys: HotKeys, num_buckets: int) -> Column:
    """Return a row's sub-bucket. Each sub-bucket is written by one task, and there are a few sub-buckets per task."""
    num_parts = num_buckets * math.ceil(
        _PARTS_PER_TASK
        * get_shuffle_partitions(hot_keys.table.sparkSession)
        / num_buckets
    )
    return pmod(key_hash(hot_keys.keys), lit(num_parts))


def with_bucket(df: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, pmod(key_hash(keys), lit(num_buckets)).cast("int"))


def repartition_by_bucket(
    df: DataFrame, num_buckets: int, hot_keys: HotKeys, salt_columns: Sequence[str]
) -> DataFrame:
    """Add `_bucket` and repartition so that each bucket spans few tasks. Hot keys are salted by `salt_columns`."""
    salt_exprs = [when(hot_keys.is_hot, xxhash64(*salt_columns))] if hot_keys else []
    return with_bucket(
        df.repartition(bucket_part(hot_keys, num_buckets), *salt_exprs),
        hot_keys.keys,
        num_buckets,
    )
