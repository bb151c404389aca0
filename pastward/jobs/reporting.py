"""Point-in-time lookups, and materialized reports for readers that should not scan the history or the log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    hll_union_agg,
    lit,
    when,
)

from pastward.functions.comparison import all_of, any_of, valid_at
from pastward.functions.time import timestamp_literal
from pastward.operators.lookups import lookup
from pastward.operators.reports import period_snapshots
from pastward.operators.sketches import aggregate_daily_activity
from pastward.operators.time_layout import LIFETIME, cluster_by_time
from pastward.sources.batches import prepare_batch
from pastward.sources.tables import Table
from pastward.spec import END, TableSpec


@dataclass(frozen=True)
class AsOfRequest:
    """A point-in-time lookup request: a business key (column name to value) and a UTC timestamp."""

    key: Mapping[str, object]
    moment: datetime


def _rows(spark: SparkSession, history: DataFrame | str) -> DataFrame:
    return Table(spark, history).read() if isinstance(history, str) else history


def look_up(
    spark: SparkSession,
    *,
    history: DataFrame | str,
    spec: TableSpec,
    key: Mapping[str, object],
    moment: datetime,
) -> DataFrame:
    """Look up one key as of `moment`. `history` is a history table path or a DataFrame of history rows."""
    return lookup(_rows(spark, history), spec, key, moment)


def answer_requests(
    spark: SparkSession,
    *,
    history: DataFrame | str,
    spec: TableSpec,
    requests: Sequence[AsOfRequest],
) -> DataFrame:
    """Return the versions valid for each of a small number of requests, with the request timestamp in `as_of`.

    The source is read once, and only for the requested keys. For a database, the key predicate is pushed down.
    """
    if not requests or any(
        set(request.key) != set(spec.history_key) for request in requests
    ):
        raise ValueError(
            f"each of one or more requests needs a value for each of {list(spec.history_key)}"
        )
    key_filters = [
        all_of(col(name) == lit(value) for name, value in request.key.items())
        for request in requests
    ]
    timestamps = array(
        *(
            when(matches, timestamp_literal(request.moment))
            for matches, request in zip(key_filters, requests)
        )
    )
    matched_df = (
        _rows(spark, history)
        .filter(any_of(key_filters))
        .withColumn("as_of", explode(array_distinct(timestamps)))
    )
    other_key_columns = [
        name for name in spec.primary_key if name not in spec.history_key
    ]
    return matched_df.filter(valid_at(col("as_of"))).select(
        *spec.history_key, "as_of", *other_key_columns, *spec.attributes, END
    )


def publish_by_time(
    spark: SparkSession, *, history: DataFrame | str, spec: TableSpec, target: str
) -> Table:
    """Overwrite `target` with a copy of the history clustered by time, enabling data skipping for `as_of` queries."""
    table = Table(spark, target, partition_by=(LIFETIME,))
    table.replace(cluster_by_time(_rows(spark, history), spec))
    return table


def snapshot_periods(
    spark: SparkSession,
    *,
    rows: DataFrame,
    periods: DataFrame,
    spec: TableSpec,
    target: str,
) -> Table:
    """Overwrite `target` with each key's opening version for each period."""
    table = Table(spark, target, ("period_id", *spec.history_key))
    table.replace(period_snapshots(rows, spec, periods))
    return table


def summarize_activity(
    spark: SparkSession,
    *,
    events: DataFrame,
    key: str,
    target: str,
    feed: str = "events",
) -> Table:
    """Merge new events into a table of daily counts and HLL sketches that supports estimates over any date range."""
    table = Table(spark, target, ("day",))

    def merge_daily_summaries(rows: DataFrame) -> DataFrame:
        daily_df = aggregate_daily_activity(rows, key)
        if not table.exists():
            return daily_df
        grouped_by_day = daily_df.unionByName(table.read()).groupBy("day")
        return grouped_by_day.agg(
            F.sum("events").alias("events"), hll_union_agg("sketch").alias("sketch")
        )

    prepare_batch(events, feed, table.progress()).write_to(table, merge_daily_summaries)
    return table
