"""Approximate aggregations using mergeable sketches, whose size does not depend on the number of rows or keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from pastward.functions.time import date_from_millis, millis_between, truncate_to_month
from pastward.operators.events import filter_change_events
from pastward.spec import END, OP_TYPE, START

PERCENTILES = (50, 95, 99)

_HLL_LG_CONFIG_K = 14  # A standard error of 0.8%.
_PERCENTILE_ACCURACY = 10_000  # A rank error of 0.01%.
_MAX_TRACKED_KEYS = 10_000  # A count error of about 0.02% of the rows.


def aggregate_daily_activity(events: DataFrame, key_col: str) -> DataFrame:
    """Return the number of `events` and a HyperLogLog `sketch` of the distinct keys for each `day`."""
    by_day = filter_change_events(events).groupBy(
        date_from_millis("ts_ms").alias("day")
    )
    return by_day.agg(
        count("*").alias("events"),
        hll_sketch_agg(key_col, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_keys(condition: Column | None = None) -> Column:
    """Return an aggregate that estimates distinct keys across daily summaries, optionally filtered by `condition`."""
    sketch = col("sketch") if condition is None else when(condition, col("sketch"))
    return hll_sketch_estimate(hll_union_agg(sketch))


def aggregate_rolling_activity(
    summaries: DataFrame, window_days: Sequence[int], prefix: str
) -> DataFrame:
    """Return each summarised day's `events` and its estimated distinct keys over each trailing window in `window_days`."""
    day_offset = col("_age")
    exploded = summaries.withColumn(
        "_age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    windows = exploded.groupBy(date_add("day", day_offset).alias("day")).agg(
        F.sum(when(day_offset == 0, col("events"))).alias("events"),
        *(
            estimate_distinct_keys(day_offset < days).alias(f"{prefix}_{days}d")
            for days in window_days
        ),
    )
    return windows.filter(col("events").isNotNull())


def _with_percentiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    value: Column,
    *aggregates: Column,
) -> DataFrame:
    estimates = percentile_approx(
        value, [percent / 100 for percent in PERCENTILES], _PERCENTILE_ACCURACY
    )
    grouped = df.groupBy(*group_cols).agg(*aggregates, estimates.alias("_estimates"))
    percentile_cols = {
        f"p{percent}_ms": col("_estimates")[index]
        for index, percent in enumerate(PERCENTILES)
    }
    return grouped.withColumns(percentile_cols).drop("_estimates")


def compute_daily_lag_percentiles(lags: DataFrame) -> DataFrame:
    """Compute the number of `envelopes`, `max_ms`, and percentiles of `lag_ms` for each `day` of `ts_ms`."""
    exact_aggs = count("*").alias("envelopes"), F.max("lag_ms").alias("max_ms")
    return _with_percentiles(
        lags, [date_from_millis("ts_ms").alias("day")], col("lag_ms"), *exact_aggs
    )


def compute_lifetime_percentiles(history: DataFrame) -> DataFrame:
    """Compute duration percentiles of closed versions, grouped by start `month` and opening operation."""
    closed = history.filter(col(END) >= col(START))
    group_cols = [truncate_to_month(START).alias("month"), OP_TYPE]
    return _with_percentiles(
        closed, group_cols, millis_between(START, END), count("*").alias("versions")
    )


def find_heavy_hitters(events: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Return keys with an estimated `min_share` or more of a month's events, with `month_events` and `estimated_events`."""
    k = math.ceil(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k", col(key_col), lit(k), lit(max(_MAX_TRACKED_KEYS, k))
    )
    monthly = events.groupBy(
        truncate_to_month(date_from_millis("ts_ms")).alias("month")
    ).agg(count("*").alias("month_events"), top_k.alias("_frequent"))
    candidates = monthly.select("month", "month_events", inline("_frequent"))
    return candidates.filter(col("count") >= min_share * col("month_events")).select(
        "month",
        col("item").alias(key_col),
        "month_events",
        col("count").alias("estimated_events"),
    )
