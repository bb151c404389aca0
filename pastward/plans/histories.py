"""Batch queries that build and update SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from pastward.jobs import dimensions, loading, reporting
from pastward.operators import dumps, envelopes, variants
from pastward.operators.bitemporal import bitemporal_history
from pastward.operators.history import build_history
from pastward.plans.datasets import (
    ASSETS,
    FORMER_NAMES,
    PROBES,
    SNAPSHOT_TIME,
    WALLETS,
    copy_stored_history,
    load,
)
from pastward.session import materialize, new_work_dir, new_work_paths
from pastward.sources.catalog import publish_history
from pastward.spec import START


def history_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history table from the full change log and return its rows."""
    changes = load(spark, folder, "asset_changes")
    paths = new_work_paths(spark, "backfill", "history", "quarantine")
    return loading.backfill_history(spark, events=changes, spec=ASSETS, **paths).read()


def history_catalog_table(
    spark: SparkSession,
    folder: str,
    table_name: str = "asset_history_by_owner",
    num_buckets: int = 16,
) -> DataFrame:
    """Publish the change log's history for SQL users as a catalog table bucketed by owner, and return its rows."""
    history = materialize(build_history(load(spark, folder, "asset_changes"), ASSETS))
    location = new_work_dir(spark, "catalog")
    publish_history(
        spark,
        history=history,
        name=table_name,
        spec=ASSETS,
        buckets=num_buckets,
        location=location,
    )
    return spark.table(table_name)


def history_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log into a copy of the stored history in a single commit and return the result."""
    changes = load(spark, folder, "asset_changes")
    paths = new_work_paths(spark, "merge", "history", "quarantine")
    copy_stored_history(spark, folder, paths["history"])
    return loading.merge_changes(spark, records=changes, spec=ASSETS, **paths).read()


def history_bucketed_merge(
    spark: SparkSession, folder: str, num_buckets: int = 32, batch_size: int = 10
) -> DataFrame:
    """Backfill a history bucketed by owner, then merge the last `batch_size` events into only the affected buckets.

    The result is the history of the full change log.
    """
    changes = load(spark, folder, "asset_changes")
    spec = replace(ASSETS, buckets=num_buckets)
    paths = new_work_paths(spark, "bucketed", "history", "quarantine")
    cutoff_seq = min(
        (seq for (seq,) in changes.select("seq").orderBy(desc("seq")).take(batch_size)),
        default=0,
    )
    loading.backfill_history(
        spark, events=changes.filter(col("seq") < cutoff_seq), spec=spec, **paths
    )
    return loading.merge_changes(
        spark, records=changes.filter(col("seq") >= cutoff_seq), spec=spec, **paths
    ).read()


def dimension_fact_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the probe facts against the history dimension, before and after merging the change log into it."""
    probes = load(spark, folder, "owner_probes")
    paths = new_work_paths(spark, "star", "dimension", "target")
    first_load, second_load = (
        dimensions.load_star(
            spark, history=history, facts=probes, columns=PROBES, spec=ASSETS, **paths
        ).select(
            lit(load_no).cast("bigint").alias("load_no"),
            *(
                "probe_id",
                "owner_id",
                "amount",
                dimensions.VERSION_KEY,
                "source_id",
                START,
                "asset_info",
            ),
        )
        for load_no, history in enumerate(
            [load(spark, folder, "asset_history"), history_merge_job(spark, folder)], 1
        )
    )
    return first_load.union(second_load)


def warehouse_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the rows that the change log adds or modifies into a warehouse seeded from the stored history."""
    changes = load(spark, folder, "asset_changes")
    warehouse = copy_stored_history(spark, folder, new_work_dir(spark, "warehouse"))
    return loading.upsert_warehouse(
        spark, events=changes, spec=ASSETS, warehouse=warehouse.path
    )


def warehouse_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate a warehouse table from the stored history, quarantining rows that violate its constraints."""
    paths = new_work_paths(spark, "reset", "warehouse", "quarantine")
    return loading.reset_warehouse(
        spark, rows=load(spark, folder, "asset_history"), spec=ASSETS, **paths
    )


def warehouse_lookup_job(
    spark: SparkSession,
    folder: str,
    requests: Sequence[reporting.AsOfRequest] = (
        reporting.AsOfRequest({"owner_id": 123}, datetime(2025, 1, 1)),
        reporting.AsOfRequest({"owner_id": 17}, datetime(2025, 5, 1)),
    ),
) -> DataFrame:
    """Upsert the change log into a warehouse copy of the stored history, then serve as-of lookups from it alone."""
    warehouse_path = copy_stored_history(
        spark, folder, new_work_dir(spark, "warehouse")
    ).path
    loading.upsert_warehouse(
        spark,
        events=load(spark, folder, "asset_changes"),
        spec=ASSETS,
        warehouse=warehouse_path,
    )
    return reporting.answer_requests(
        spark, history=warehouse_path, spec=ASSETS, requests=requests
    )


def backlog_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the event, message and envelope backlogs into a copy of the stored history."""
    layouts = {
        "asset_changes": "events",
        "topic_messages": "messages",
        "cdc_envelopes": "envelopes",
    }
    backlogs = [
        loading.Backlog(feed, load(spark, folder, feed), layout)
        for feed, layout in layouts.items()
    ]
    paths = new_work_paths(spark, "catch-up", "history", "quarantine")
    copy_stored_history(spark, folder, paths["history"])
    return loading.catch_up(spark, backlogs=backlogs, spec=ASSETS, **paths).read()


def history_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history in arrival order, patch it to capture-time order, and return the corrected rows."""
    changes = load(spark, folder, "asset_changes")
    paths = new_work_paths(spark, "corrections", "history", "quarantine")
    history_table = loading.backfill_history(
        spark, events=changes, spec=ASSETS, **paths
    )
    return loading.correct_late_events(
        spark, events=changes, spec=ASSETS, history=history_table.path
    )


def history_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history keyed by asset.

    An owner can hold multiple assets, and a transfer closes the previous owner's version.
    """
    return build_history(
        load(spark, folder, "asset_changes"), ASSETS.keyed_by("id")
    ).select(*ASSETS.history_types)


def history_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the history from the source table snapshot to include assets that predate the change log."""
    source = load(spark, folder, "item_assets")
    changes = load(spark, folder, "asset_changes")
    return variants.build_bootstrapped_history(source, SNAPSHOT_TIME, changes, ASSETS)


def history_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history in capture-time order, so late and duplicate events cause no overlaps or stale values."""
    return variants.build_event_time_history(
        load(spark, folder, "asset_changes"), ASSETS
    )


def history_business_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history whose versions start at business time (`registered_at`) rather than capture time."""
    return variants.build_business_time_history(
        load(spark, folder, "asset_changes"), ASSETS, "registered_at"
    )


def history_bitemporal(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history of both valid time and system time, so backdated changes preserve previously known state."""
    return bitemporal_history(
        load(spark, folder, "asset_changes"), ASSETS, "registered_at"
    )


def history_daily_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Build a compact history with each owner's end-of-day value for each day with a change."""
    return variants.build_daily_history(load(spark, folder, "asset_changes"), ASSETS)


def history_transfer_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Build owner history from envelopes, using `before` images to close the previous owner's version on transfer."""
    parsed = envelopes.read_envelopes(
        load(spark, folder, "cdc_envelopes"), ASSETS, with_before=True
    )
    return variants.build_transfer_aware_history(envelopes.accepted(parsed), ASSETS)


def history_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wallet history, which has a two-column composite key and decimal and array attributes."""
    return build_history(
        envelopes.flatten_images(load(spark, folder, "wallet_changes"), WALLETS),
        WALLETS,
    )


def history_tracked_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wallet history, versioning status (SCD Type 2) and overwriting balance and tags in place."""
    events = envelopes.flatten_images(load(spark, folder, "wallet_changes"), WALLETS)
    return variants.build_tracked_history(events, WALLETS, ["status"])


def history_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Build per-asset history from periodic full dumps alone, for sources without a change log."""
    return dumps.build_history_from_dumps(
        load(spark, folder, "asset_dumps"), "id", list(FORMER_NAMES.values())
    )
