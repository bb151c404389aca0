"""Queries that audit, repair and maintain the stored history."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pastward.jobs import loading, maintenance
from pastward.operators import audits, rewrites
from pastward.plans.datasets import (
    ASSETS,
    FORMER_NAMES,
    SNAPSHOT_TIME,
    copy_stored_history,
    load,
)
from pastward.session import new_work_dir, new_work_paths
from pastward.streaming.runner import split_into_ranges


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "asset_history")


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions with inverted, zero-length or overlapping intervals, or an incorrect `is_current` flag."""
    return audits.find_integrity_violations(_history(spark, data_dir), ASSETS)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals after an owner's first version in which the owner had no valid version."""
    return audits.find_validity_gaps(_history(spark, data_dir), ASSETS)


def history_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the history's current rows and a source table snapshot taken at the same time."""
    mismatch_labels = {
        "id": "asset_gone",
        "owner_id": "other_owner",
        "asset_info": "other_info",
    }
    return audits.find_source_mismatches(
        _history(spark, data_dir),
        load(spark, data_dir, "item_assets"),
        ASSETS,
        mismatch_labels,
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history to fix overlaps, inverted intervals and incorrect flags, marking the repaired rows."""
    target_path = new_work_dir(spark, "repaired")
    return maintenance.repair_history(
        spark, rows=_history(spark, data_dir), spec=ASSETS, history=target_path
    )


def history_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history, merging the redundant versions created by no-op updates."""
    target_path = new_work_dir(spark, "coalesced")
    return maintenance.coalesce_history(
        spark, rows=_history(spark, data_dir), spec=ASSETS, history=target_path
    )


def history_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Archive versions closed by `cutoff` so that recent lookups scan less data, and return both tiers."""
    paths = new_work_paths(spark, "tiers", "history", "archive")
    return maintenance.archive_history(
        spark, rows=_history(spark, data_dir), spec=ASSETS, cutoff=cutoff, **paths
    )


def history_rollback(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Write the history rolled back to `as_of` so that a bad range of changes can be replayed."""
    history_df = _history(spark, data_dir)
    target_path = new_work_dir(spark, "rolled-back")
    return maintenance.roll_back_history(
        spark, rows=history_df, spec=ASSETS, moment=as_of, history=target_path
    ).read()


def history_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Rewrite the history, purging owners with no valid version since `cutoff`, and report superseded paths."""
    paths = new_work_paths(spark, "purged", "history", "report")
    return maintenance.purge_history(
        spark, rows=_history(spark, data_dir), spec=ASSETS, cutoff=cutoff, **paths
    ).read()


def history_resync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync a copy of the stored history with the source table and return each row with the action taken."""
    table = copy_stored_history(spark, data_dir, new_work_dir(spark, "resynced"))
    source_df = load(spark, data_dir, "item_assets")
    return maintenance.resync_history(
        spark, history=table.path, source=source_df, taken_at=SNAPSHOT_TIME, spec=ASSETS
    )


def history_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history to the alternate warehouse schema, with renamed columns and second-precision timestamps."""
    history_df = _history(spark, data_dir)
    paths = new_work_paths(spark, "migrated", "target", "violations")
    return maintenance.migrate_history(
        spark, rows=history_df, spec=ASSETS, renames=FORMER_NAMES, **paths
    ).read()


def history_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate a change log from the history to bootstrap a new consumer after topic retention has expired."""
    events_df = rewrites.to_events(_history(spark, data_dir), ASSETS)
    return events_df.select("owner_id", "event_no", "op", "id", "asset_info", "ts_ms")


def history_table_compaction(
    spark: SparkSession, data_dir: str, num_commits: int = 10
) -> DataFrame:
    """Merge the change log in multiple commits, compacting the table concurrently with the last one.

    Return the history with the whole log applied, read after both the merge and the compaction have finished.
    """
    paths = new_work_paths(spark, "compaction", "history", "quarantine")
    table = copy_stored_history(spark, data_dir, paths["history"])

    def merge_batch(batch_df: DataFrame) -> None:
        loading.merge_changes(spark, records=batch_df, spec=ASSETS, **paths)

    *earlier_batches, last_batch_df = split_into_ranges(
        load(spark, data_dir, "asset_changes"), "seq", num_commits
    )
    for batch_df in earlier_batches:
        merge_batch(batch_df)
    with ThreadPoolExecutor(1) as pool:
        merge_future = pool.submit(
            inheritable_thread_target(spark)(merge_batch), last_batch_df
        )
        maintenance.compact_history(spark, spec=ASSETS, history=table.path)
        merge_future.result()
    return table.read()
