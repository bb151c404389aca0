"""A change log that serves recent point-in-time lookups without scanning older partitions.

The log is partitioned by week of capture time. A snapshot table holds each key's latest event before a cutoff (the
frontier), which trails the latest batch's median capture time by one to two weeks. The snapshot and the partitions
since the cutoff cover any later lookup. The cutoff only affects how much data is read: it never changes results, and
late events are always accepted.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from pastward.functions.arithmetic import floor_div
from pastward.functions.time import to_millis
from pastward.operators.grouping import (
    RowFilter,
    join_lookup,
    get_latest_per_key,
    build_key_filter,
)
from pastward.session import cached
from pastward.sources.batches import prepare_batch
from pastward.sources.feeds import Feed
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.spec import CAPTURE_ORDER, TableSpec

_WEEK = "_week"
_WEEK_MS = 7 * 86_400_000
_MIN_WEEK = -(2**63) // _WEEK_MS


def _week_range_filter(start_week: int, end_week: int) -> RowFilter:
    return lambda events: events.filter(
        (col(_WEEK) >= start_week) & (col(_WEEK) < end_week)
    )


@dataclass(frozen=True)
class SettlingLog:
    """Stores a feed's events at `path`, and a snapshot of each key's latest pre-cutoff event at `path/settled`."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def append(self, events: DataFrame, feed: Feed) -> None:
        """Append a batch and advance the cutoff. Retrying a partially failed batch completes it."""
        with_week = events.withColumn(_WEEK, floor_div("ts_ms", _WEEK_MS))
        batch = prepare_batch(with_week, feed, self._log.progress())
        batch.write_to(self._log, lambda df: df.select(*with_week.columns))
        self._settled.create(with_week)
        self._settle(with_week)

    def events_for(
        self, facts: DataFrame, time_col: str, time_range: tuple[int, int]
    ) -> DataFrame:
        """Return candidate events, including the latest for each fact's key as of `time_col`. May contain duplicates.

        `time_range` bounds the fact timestamps, in epoch milliseconds. Partitions before the cutoff are read only for
        keys whose snapshot event is later than one of their facts.
        """
        key = self.spec.key
        cutoff = self._frontier()
        end_week = time_range[1] // _WEEK_MS + 1
        key_filter = build_key_filter(facts.select(*key))
        snapshot = self._settled.read(narrow=key_filter)
        events = snapshot.unionByName(
            self._log.read(narrow=[_week_range_filter(cutoff, end_week), key_filter])
        )
        if time_range[0] // _WEEK_MS < cutoff:
            min_times = facts.groupBy(*key).agg(
                F.min(to_millis(time_col)).alias("_asked")
            )
            lookback_keys = build_key_filter(
                join_lookup(min_times, snapshot, key)
                .filter("_asked < ts_ms")
                .select(*key)
            )
            lookback_weeks = _week_range_filter(_MIN_WEEK, min(cutoff, end_week))
            events = events.unionByName(
                self._log.read(narrow=[lookback_weeks, lookback_keys])
            )
        latest_before_range = get_latest_per_key(
            events.filter(col("ts_ms") < time_range[0]), key, CAPTURE_ORDER
        )
        return (
            events.filter(col("ts_ms").between(*time_range))
            .union(latest_before_range)
            .drop(_WEEK)
        )

    @cached_property
    def _log(self) -> Table:
        return Table(
            self.spark,
            self.path,
            cluster_by=self.spec.key,
            partition_by=(_WEEK,),
            buckets=self.spec.buckets,
        )

    @cached_property
    def _settled(self) -> Table:
        return Table(
            self.spark,
            f"{self.path}/settled",
            self.spec.key,
            self.spec.key,
            buckets=self.spec.buckets,
        )

    def _frontier(self) -> int:
        """Return the cutoff: the first week not covered by the snapshot. The two are committed atomically."""
        cutoff_us = self._settled.progress().clock
        return _MIN_WEEK if cutoff_us is None else cutoff_us // (1000 * _WEEK_MS)

    def _settle(self, batch_df: DataFrame) -> None:
        """Advance the cutoff, upserting the newly covered weeks and the batch's late events into the snapshot."""
        min_week, median_week = batch_df.agg(
            F.min(_WEEK), percentile_approx(_WEEK, 0.5)
        ).first()
        if min_week is None:
            return
        # Use the median, capped at the current time, so that future-dated events cannot push the cutoff ahead.
        key, old_cutoff = self.spec.key, self._frontier()
        new_cutoff = max(
            old_cutoff, min(median_week, int(1000 * time.time()) // _WEEK_MS) - 1
        )
        if new_cutoff == old_cutoff <= min_week:
            return
        events = self._log.read(
            narrow=_week_range_filter(old_cutoff, new_cutoff)
        ).unionByName(batch_df.filter(col(_WEEK) < old_cutoff))
        with cached(get_latest_per_key(events, key, CAPTURE_ORDER)) as latest:
            candidates = latest.unionByName(
                self._settled.read(narrow=build_key_filter(latest.select(*key)))
            )
            self._settled.write(
                get_latest_per_key(candidates, key, CAPTURE_ORDER),
                Progress(clock=new_cutoff * 1000 * _WEEK_MS),
            )
        if new_cutoff > old_cutoff and self._settled.layer_count() > 1:
            self._settled.compact()
