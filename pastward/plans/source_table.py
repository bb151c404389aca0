"""Asset-level queries: source table mirroring, full dumps, ownership transfers and primary key changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pastward.jobs.capture import mirror_source
from pastward.operators import dumps, lineage, source_rows
from pastward.plans.datasets import ASSET_ROWS, ASSETS, FORMER_NAMES, load
from pastward.session import new_work_dir


def _load_log_and_source(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "asset_changes"), load(spark, folder, "item_assets")


def source_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Build an up-to-date mirror of the source table by merging the change log into its snapshot."""
    changes, source = _load_log_and_source(spark, folder)
    target = new_work_dir(spark, "mirror")
    return mirror_source(
        spark, source=source, events=changes, spec=ASSET_ROWS, mirror=target
    ).read()


def mirror_dump_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Check the change log for completeness by replaying it up to each full dump and returning all mismatches."""
    changes, source = _load_log_and_source(spark, folder)
    return dumps.find_replay_mismatches(
        source, changes, load(spark, folder, "asset_dumps"), ASSET_ROWS, FORMER_NAMES
    )


def daily_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one net create, update or delete per asset and day, for downstream loads at daily grain."""
    return source_rows.compute_daily_net_changes(
        *_load_log_and_source(spark, folder), ASSETS
    )


def dump_diff_events(spark: SparkSession, folder: str) -> DataFrame:
    """Derive change events by diffing consecutive full dumps, for sources without log-based CDC."""
    rename_map = {former_name: name for name, former_name in FORMER_NAMES.items()}
    return dumps.derive_events_from_dumps(
        load(spark, folder, "asset_dumps").withColumnsRenamed(rename_map), ASSETS
    )


def asset_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ownership transfer for each asset."""
    return source_rows.find_transfers(
        *_load_log_and_source(spark, folder), ASSETS, "owner_id"
    )


def asset_rekey_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each asset's IDs across primary key changes so that their histories can be joined."""
    return lineage.build_rekey_lineages(load(spark, folder, "asset_changes"), ASSETS)


def owner_transfer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of owners connected by asset transfers, to limit the scope of an audit or rebuild."""
    changes, source = (
        df.select("id", "owner_id") for df in _load_log_and_source(spark, folder)
    )
    return lineage.find_owner_groups(changes.union(source), "id", "owner_id")
