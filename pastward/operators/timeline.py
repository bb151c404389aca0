"""Skew-tolerant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. This module splits hot keys into ordered ranges, called slices.
Each slice is its own window partition, and any state it needs from other slices (the next row, a running total) is
joined in from a table with one row per slice. Without hot keys, the plan is a single standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    first,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pastward.functions.arithmetic import as_column
from pastward.operators.skew import HotKeys, SkewSource

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into three stages so that it can be computed per slice.

    Attributes:
        summary: Builds the partial aggregate for a slice, given the sort key.
        carry: Builds the value carried in from other slices, given the summaries and a window over the key's slices.
        result: Builds each row's value, given the carry (null for an unsliced key) and a window over the slice.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _offset_scan(
    value: Column | str,
    function_name: str,
    boundary_agg: Callable[[Column, Column], Column],
) -> Scan:
    value = as_column(value)
    return Scan(
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, slices: call_function(function_name, summary).over(
            slices
        ),
        result=lambda carry, window: call_function(
            function_name, value, lit(1), carry
        ).over(window),
    )


def lag_value(value: Column | str) -> Scan:
    """Return a scan for the value in the key's previous row."""
    return _offset_scan(value, "lag", max_by)


def lead_value(value: Column | str) -> Scan:
    """Return a scan for the value in the key's next row."""
    return _offset_scan(value, "lead", min_by)


def last_non_null(value: Column | str) -> Scan:
    """Return a scan for the last non-null value up to and including the current row (forward fill)."""
    value = as_column(value)
    return Scan(
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: last(summary, ignorenulls=True).over(
            _before(slices)
        ),
        result=lambda carry, window: coalesce(
            last(value, ignorenulls=True).over(_running_frame(window)), carry
        ),
    )


def next_non_null(value: Column | str) -> Scan:
    """Return a scan for the first non-null value after the current row."""
    value = as_column(value)

    def lead_ignore_nulls(column: Column, window: WindowSpec) -> Column:
        return call_function("lead", column, lit(1), lit(None), lit(True)).over(window)

    return Scan(
        summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        carry=lead_ignore_nulls,
        result=lambda carry, window: coalesce(lead_ignore_nulls(value, window), carry),
    )


def earliest(value: Column | str) -> Scan:
    """Return a scan for the first non-null value across all of the key's rows."""
    value = as_column(value)
    return Scan(
        summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: first(summary, ignorenulls=True).over(
            _whole(slices)
        ),
        result=lambda carry, window: coalesce(
            carry, first(value, ignorenulls=True).over(_whole(window))
        ),
    )


def _extremum_scan(
    value: Column | str,
    aggregate: Callable,
    combine: Callable,
    carry_frame: Callable,
    row_frame: Callable,
) -> Scan:
    return Scan(
        summary=lambda _: aggregate(value),
        carry=lambda summary, slices: aggregate(summary).over(carry_frame(slices)),
        result=lambda carry, window: combine(
            aggregate(value).over(row_frame(window)), carry
        ),
    )


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum up to and including the current row."""
    return _extremum_scan(value, F.max, greatest, _before, _running_frame)


def running_min(value: Column | str) -> Scan:
    """Return a scan for the minimum up to and including the current row."""
    return _extremum_scan(value, F.min, least, _before, _running_frame)


def max_before(value: Column | str) -> Scan:
    """Return a scan for the maximum over the key's preceding rows."""
    return _extremum_scan(value, F.max, greatest, _before, _before)


def overall_max(value: Column | str) -> Scan:
    """Return a scan for the maximum over all of the key's rows."""
    return _extremum_scan(value, F.max, greatest, _whole, _whole)


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum up to and including the current row, which is 0 until the first non-null value."""
    zero = lit(0)
    return Scan(
        summary=lambda _: F.sum(value),
        carry=lambda summary, slices: F.sum(summary).over(_before(slices)),
        result=lambda carry, window: coalesce(
            F.sum(value).over(_running_frame(window)), zero
        )
        + coalesce(carry, zero),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within the key."""
    return running_sum(lit(1))


def total(value: Column | str) -> Scan:
    """Return a scan for the sum over all of the key's rows."""
    return Scan(
        summary=lambda _: F.sum(value),
        carry=lambda summary, slices: F.sum(summary).over(_whole(slices)),
        result=lambda carry, window: coalesce(carry, F.sum(value).over(_whole(window))),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. Successive scans share one shuffle and one sort.

    Rows with equal sort keys stay in the same slice, so the sort key should be unique within each key.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_hot: Column | None
    _in_ranges: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: SkewSource | None = None,
    ) -> Timeline:
        """Create a timeline, sampling `rows` for hot keys and splitting those keys into slices.

        Pass `sized_by` to sample it instead when `rows` is expensive to compute. It needs the same key and sort
        columns and a similar distribution, such as the same data before filtering or deduplication.
        """
        hot_keys = HotKeys.of(rows if sized_by is None else sized_by, keys)
        if not hot_keys:
            return cls(rows, tuple(keys), tuple(order_by), None)
        return cls(
            hot_keys.sliced(rows, order_by, _SLICE),
            tuple(keys),
            tuple(order_by),
            hot_keys.is_hot,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per scan."""
        if self._is_hot is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            results = {
                name: scan.result(lit(None), window) for name, scan in scans.items()
            }
            return replace(self, _rows=self._rows.withColumns(results))

        carries = self._carries(scans)
        join_condition = (struct(*self._keys) == col("_carry_key")) & (
            col(_SLICE) == col("_carry_slice")
        )
        window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        results = {
            name: scan.result(col(f"_carry_of_{name}"), window)
            for name, scan in scans.items()
        }
        # Safe to broadcast at any data size: one row per slice, and `HotKeys` creates at most a few slices per task.
        joined = self._rows.join(broadcast(carries), join_condition, "left")
        if self._in_ranges:
            joined = joined.repartitionByRange(_SLICE)
        return replace(self, _rows=joined.withColumns(results).drop(*carries.columns))

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = (
            self._rows.filter(self._is_hot)
            .groupBy(
                struct(*self._keys).alias("_carry_key"),
                col(_SLICE).alias("_carry_slice"),
            )
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        slices = Window.partitionBy("_carry_key").orderBy("_carry_slice")
        carry_cols = (
            scan.carry(col(name), slices).alias(f"_carry_of_{name}")
            for name, scan in scans.items()
        )
        return summaries.select("_carry_key", "_carry_slice", *carry_cols)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sized_by: SkewSource | None = None,
    /,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan to `rows`, partitioning by `keys` and ordering by `order_by`."""
    return Timeline.of(rows, keys, order_by, sized_by).scan(**scans).rows


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by `order_by`. A single shuffle gives each task a contiguous, sorted range."""
    timeline = replace(
        Timeline.of(rows.withColumn("_all", lit(0)), ["_all"], order_by),
        _in_ranges=True,
    )
    return timeline.scan(**{output_col: row_number()}).rows.drop("_all")
