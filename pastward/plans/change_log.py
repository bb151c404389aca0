"""Queries that clean and audit the change event logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pastward.jobs import capture
from pastward.operators import events
from pastward.plans.datasets import ASSETS, WALLETS, load
from pastward.session import new_work_dir


def event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate asset events, keeping the first arrival of each with its delivery count."""
    return events.deduplicate(load(spark, folder, "asset_changes"), ASSETS)


def event_constraint_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the events that the history skips or cannot store, with the constraint each one violates."""
    changes = load(spark, folder, "asset_changes")
    target = new_work_dir(spark, "quarantine")
    return capture.quarantine_unusable(
        spark, events=changes, spec=ASSETS, quarantine=target
    ).read()


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report events that arrived after a newer change for the same owner, with their lateness and a redelivery flag."""
    return events.find_late_events(load(spark, folder, "asset_changes"), ASSETS)


def event_sequence_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find events that violate the asset lifecycle: duplicate creates and orphan updates or deletes."""
    return events.find_sequence_anomalies(
        load(spark, folder, "asset_changes"), load(spark, folder, "item_assets"), "id"
    )


def history_overwritten_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find events whose version is silently overwritten by a primary key collision, and flag lost values."""
    return events.find_overwritten_events(load(spark, folder, "asset_changes"), ASSETS)


def log_compaction(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Compact the log before `cutoff` to the latest event per owner, so that new consumers have less to replay."""
    changes = load(spark, folder, "asset_changes")
    target = new_work_dir(spark, "log")
    return capture.compact_events(
        spark, events=changes, spec=ASSETS, horizon=cutoff, target=target
    ).read()


def field_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of wallet updates, with the old and new value of each changed column."""
    return events.explode_field_changes(
        load(spark, folder, "wallet_changes"), WALLETS.key
    )


def wallet_lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find wallet events whose `before` image differs from the previous `after` image, indicating a lost change."""
    return events.find_before_image_mismatches(
        load(spark, folder, "wallet_changes"), WALLETS.key
    )
