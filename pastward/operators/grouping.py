"""Skew-tolerant per-key deduplication, lookup joins and key filters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from pastward.operators.buckets import key_hash
from pastward.operators.skew import SALT, HotKeys, SkewSource

RowFilter = Callable[[DataFrame], DataFrame]

BROADCAST_KEYS = "spark.pastward.broadcastKeys"

_DEFAULT_BROADCAST_KEYS = 1_000_000
_MAX_IN_LIST_KEYS = 1000
# Above this row count the distinct keys rarely fit in an IN list, so checking is not worth a Spark job.
_MAX_IN_LIST_ROWS = 100_000
# At this many keys per bucket, almost every bucket contains a key, so there is little to prune.
_BUCKET_SATURATION_KEYS = 4
_BLOOM_FILTER_WORDS = 1 << 20


def _struct_sql(names: Sequence[str]) -> str:
    return "struct(" + ", ".join(f"`{name}`" for name in names) + ")"


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key, nulls lowest. Uses partial aggregation before the shuffle."""
    columns = rows.columns
    non_key_columns = [name for name in columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        expr(
            f"max_by({_struct_sql(non_key_columns)}, {_struct_sql(order_by)}) AS _last"
        )
    )
    return latest.selectExpr(
        *(f"`{name}`" if name in keys else f"_last.`{name}`" for name in columns)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: SkewSource | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, using null-safe key equality.

    `sized_by` is sampled for hot keys, and can be `rows` itself or a cheaper source with the same distribution. Rows
    with a hot key are salted by content and the lookup row is replicated per salt, spreading them across all tasks.

    Without it, skew is left to adaptive query execution, which only splits a join when both sides come directly from
    a shuffle. A lookup that was just aggregated by the key would prevent that, so the join key is packed in a struct.
    """
    if sized_by is not None and (hot_keys := HotKeys.of(sized_by, keys)):
        rows = hot_keys.salted(rows)
        lookup = hot_keys.replicated(lookup)
        keys = [*keys, SALT]
    join_key_expr = f"{_struct_sql(keys)} AS _packed"
    lookup_values = lookup.selectExpr("*", join_key_expr).drop(*keys)
    return (
        rows.selectExpr("*", join_key_expr)
        .join(lookup_values, "_packed", how)
        .drop("_packed", SALT)
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def build_bloom_filter(keys: DataFrame) -> RowFilter:
    """Build a filter that keeps all rows matching `keys`, plus a few false positives, without shuffling the rows.

    Each key's hash sets one bit in a broadcast bitmap. The bitmap's size is bounded, so tens of millions of
    keys only raise the false positive rate.
    """

    def get_word_and_mask(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        hashed = xxhash64(*columns)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
        )
        return shiftright(hashed, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1), bit_mask

    def apply_filter(rows: DataFrame) -> DataFrame:
        # Cast the keys to match `rows`, because equal values of different types hash differently.
        word_index, bit_mask = get_word_and_mask(
            [
                col(field.name).cast(field.dataType)
                for field in rows.select(*keys.columns).schema
            ]
        )
        bitmap = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        word_index, bit_mask = get_word_and_mask(keys.columns)
        is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
        return rows.join(broadcast(bitmap), is_set, "left_semi")

    return apply_filter


def _sql_literal(value: int | str | None) -> str:
    return (
        "NULL"
        if value is None
        else (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else str(value)
        )
    )


@dataclass(frozen=True)
class KeyFilter:
    """A filter that keeps the rows of a large table whose key hash matches a row of `keys`.

    The number of distinct keys only affects how much is read and the join strategy. Up to a thousand are pushed down
    as an IN list, which lets Parquet skip data using Bloom filters and page statistics. Larger sets are semi-joined on
    their hashes, which are broadcast if within the limit. `count` is an upper bound on the number of keys, and avoids
    counting them if it is low enough. When they are counted, a min/max filter is also added for each integer column.
    """

    keys: DataFrame
    count: int | None = None

    def buckets(self, columns: Sequence[str], num_buckets: int) -> list[int] | None:
        """Return the buckets that may contain the keys in a table bucketed by `columns`, or None for all buckets.

        If there are too many keys for an IN list, Spark computes the buckets, so only distinct bucket ids are collected.
        """
        if list(columns) != self.keys.columns:
            return None
        if self._listed is not None:
            return sorted({key["_hash"] % num_buckets for key in self._listed})
        if num_buckets * _BUCKET_SATURATION_KEYS <= self._most_listed:
            return None
        bucket_ids = self.keys.select(
            pmod(key_hash(columns), lit(num_buckets))
        ).distinct()
        return sorted(bucket for (bucket,) in bucket_ids.collect())

    def __call__(self, rows: DataFrame) -> DataFrame:
        conditions, key_count = self._conditions
        for condition in conditions:
            rows = rows.filter(condition)
        if self._listed is not None and len(conditions) == len(self.keys.columns) == 1:
            return rows
        # Cast the keys to match `rows`, because equal values of different types hash differently.
        cast_keys = (
            col(field.name).cast(field.dataType)
            for field in rows.select(*self.keys.columns).schema
        )
        hashes = self.keys.select(xxhash64(*cast_keys).alias("_hash")).distinct()
        hashes = broadcast(hashes) if key_count <= self._limit else hashes
        return rows.join(
            hashes, xxhash64(*self.keys.columns) == col("_hash"), "left_semi"
        )

    @cached_property
    def _limit(self) -> int:
        return int(
            self.keys.sparkSession.conf.get(
                BROADCAST_KEYS, str(_DEFAULT_BROADCAST_KEYS)
            )
        )

    @property
    def _most_listed(self) -> int:
        return min(self._limit, _MAX_IN_LIST_KEYS)

    @cached_property
    def _listed(self) -> list[Row] | None:
        if (self.count or 0) > _MAX_IN_LIST_ROWS:
            return None
        collected_keys = (
            self.keys.distinct()
            .withColumn("_hash", key_hash(self.keys.columns))
            .take(self._most_listed + 1)
        )
        return collected_keys if len(collected_keys) <= self._most_listed else None

    @cached_property
    def _conditions(self) -> tuple[list[str], int]:
        """The predicates to push down to the file scan, and an upper bound on the number of keys."""
        if self._listed is not None:
            names = [
                field.name
                for field in self.keys.schema
                if isinstance(field.dataType, IntegralType | StringType)
            ]
            return [self._among_listed(name) for name in names], len(self._listed)
        if self.count is not None and self.count <= self._limit:
            return [], self.count
        names = [
            field.name
            for field in self.keys.schema
            if isinstance(field.dataType, IntegralType)
        ]
        min_max_exprs = (array(F.min(name), F.max(name)) for name in names)
        key_count, *ranges = (
            self.keys.distinct().agg(F.count("*"), *min_max_exprs).first()
        )
        bounds_sql = (" AND ".join(map(_sql_literal, bounds)) for bounds in ranges)
        return [
            f"`{name}` BETWEEN {bounds} OR `{name}` IS NULL"
            for name, bounds in zip(names, bounds_sql)
        ], key_count

    def _among_listed(self, name: str) -> str:
        values = {key[name] for key in self._listed}
        in_predicate = (
            f"`{name}` IN ({', '.join(map(_sql_literal, values - {None}))})"
            if values - {None}
            else "false"
        )
        return f"{in_predicate} OR `{name}` IS NULL" if None in values else in_predicate


def build_key_filter(keys: DataFrame, max_key_count: int | None = None) -> KeyFilter:
    """Build a filter for `keys`, of which there are at most `max_key_count`. Nothing is read until it is applied."""
    return KeyFilter(keys, max_key_count)
