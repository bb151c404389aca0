"""Incrementally maintains aggregates over a CDC source, retracting the old values of updated and deleted rows.

A state table holds each key's latest event, including deletes, so that an older event cannot restore a deleted row.
The totals record the state version they reflect, and advance by applying deltas for the changed keys. A failure
between the two commits therefore leaves the totals consistent, and the next batch brings them up to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, to_json, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from pastward.operators.constraints import filter_valid_events
from pastward.operators.envelopes import flatten_images
from pastward.operators.grouping import get_latest_per_key, build_key_filter, semi_join
from pastward.session import cached
from pastward.sources.batches import Batch, prepare_batch
from pastward.sources.feeds import Feed
from pastward.sources.progress import Progress
from pastward.sources.tables import DELETED, Table
from pastward.spec import CAPTURE_ORDER, DELETE, TableSpec
from pastward.streaming.runner import start_batches

_STATE = "state"


@dataclass(frozen=True)
class _Totals:
    spec: TableSpec
    group_by: Sequence[str]
    amount: str
    state: Table
    table: Table

    def decide(self, batch: Batch) -> None:
        """Upsert the events that are now the latest for their key, with the commit version as their `generation`."""
        spec, version = self.spec, self.state.version()
        columns = dict.fromkeys(
            [*spec.key, *self.group_by, self.amount, "op", *CAPTURE_ORDER]
        )
        generation = lit(0 if version is None else version + 1).cast("bigint")
        events = (
            flatten_images(batch.records, spec)
            if "after" in batch.records.columns
            else batch.records
        )
        candidates = filter_valid_events(events, spec).select(
            *columns, generation.alias("generation")
        )
        if version is not None:
            candidates = candidates.unionByName(
                self.state.read(
                    version, build_key_filter(candidates.select(*spec.key), batch.size)
                )
            )
        latest = get_latest_per_key(candidates, spec.key, CAPTURE_ORDER).filter(
            col("generation") == generation
        )
        self.state.write(latest, batch.progress, based_on=version)

    def catch_up(self) -> None:
        """Atomically update every group that has changed since the last applied state version."""
        applied_version = self.table.progress().offset(_STATE)
        version = self.state.version()
        if applied_version == version:
            return
        with cached(self._adjusted(applied_version, version)) as groups:
            # Sums support retraction but maximums do not, so rescan only the groups whose maximum was removed.
            stale_groups = groups.filter("_dethroned").select(*self.group_by)
            if not stale_groups.isEmpty():
                members = self._members(
                    self.state.read(version).transform(build_key_filter(stale_groups))
                )
                recomputed = members.groupBy("group_key").agg(
                    F.max("amount").alias("_found")
                )
                max_amount = when(col("_dethroned"), col("_found")).otherwise(
                    col("highest")
                )
                groups = groups.join(recomputed, "group_key", "left").withColumn(
                    "highest", max_amount
                )
            self.table.write(
                groups.drop("_dethroned", "_found"), Progress({_STATE: {"0": version}})
            )

    def _members(self, latest_events: DataFrame) -> DataFrame:
        """Return the non-deleted rows. Grouping values may be null, so their JSON serves as the group's primary key."""
        group_key = to_json(struct(*self.group_by)).alias("group_key")
        active_rows = latest_events.filter(col("op") != DELETE)
        return active_rows.select(
            group_key, *self.group_by, col(self.amount).alias("amount")
        )

    def _adjusted(self, applied_version: int | None, version: int) -> DataFrame:
        is_newer = col("generation") > (
            -1 if applied_version is None else applied_version
        )
        changed = self.state.read(version, lambda df: df.filter(is_newer))
        deltas = self._members(changed).withColumn("sign", lit(1))
        sign = col("sign")
        amount = col("amount")
        if applied_version is not None:
            previous = self.state.read(
                applied_version, build_key_filter(changed.select(*self.spec.key))
            )
            retractions = self._members(semi_join(previous, changed, self.spec.key))
            deltas = deltas.union(retractions.withColumn("sign", lit(-1)))
        groups = deltas.groupBy("group_key", *self.group_by).agg(
            F.sum(sign).alias("members"),
            F.sum(when(sign > 0, amount).otherwise(-amount)).alias("total"),
            F.max(when(sign > 0, amount)).alias("highest"),
            F.max(when(sign < 0, amount)).alias("_left"),
        )
        stored = groups.limit(0) if applied_version is None else self.table.read()
        old_totals = stored.select(
            "group_key", struct("members", "total", "highest").alias("old")
        )
        row_count = col("members") + zeroifnull("old.members")
        total = (zeroifnull("total") + zeroifnull("old.total")).cast(
            groups.schema["total"].dataType
        )
        is_max_stale = (col("_left") == col("old.highest")) & ~(
            col("highest") >= col("_left")
        ).eqNullSafe(True)
        return groups.join(old_totals, "group_key", "left").select(
            "group_key",
            *self.group_by,
            row_count.alias("members"),
            total.alias("total"),
            greatest("highest", "old.highest").alias("highest"),
            (is_max_stale & (row_count > 0)).alias("_dethroned"),
            (row_count == 0).alias(DELETED),
        )


def start_totals(
    spark: SparkSession,
    *,
    source: Feed,
    spec: TableSpec,
    group_by: Sequence[str],
    amount: str,
    state: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each group's row count (`members`) and the sum (`total`) and maximum (`highest`) of column `amount`.

    The feed contains change events or typed envelopes with an `after` image. Each key's latest valid event by capture
    time is used, however late it arrives. Null is a valid grouping value, null amounts are ignored, and groups that
    become empty are deleted.
    """
    state_table = Table(spark, state, spec.key, spec.key, buckets=spec.buckets)
    totals = _Totals(
        spec, group_by, amount, state_table, Table(spark, target, ("group_key",))
    )

    def process_batch(records: DataFrame) -> None:
        batch = prepare_batch(records, source, totals.state.progress())
        if batch.counts or not totals.state.exists():
            totals.decide(batch)
        totals.catch_up()

    return start_batches(
        source.stream(spark).drop("before"), process_batch, checkpoint, interval
    )
