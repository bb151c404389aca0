"""Point-in-time lookups, as-of joins and reports on owner holdings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pastward.jobs.reporting import publish_by_time, snapshot_periods
from pastward.operators import lookups, reports, source_rows
from pastward.operators.envelopes import flatten_images
from pastward.operators.intervals import Intervals, join_overlapping
from pastward.plans.datasets import ASSETS, SNAPSHOT_TIME, WALLETS, load
from pastward.session import materialize, new_work_dir
from pastward.spec import START

MIDYEAR = datetime(2024, 7, 1)
NEW_YEAR = datetime(2025, 1, 1)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "asset_history")


def _load_probes(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    return load(spark, folder, "owner_probes").select(
        "probe_id", "owner_id", "probe_ts", *extra_cols
    )


def point_in_time_lookup(
    spark: SparkSession, folder: str, owner_id: int = 123, as_of_ts: datetime = NEW_YEAR
) -> DataFrame:
    """Return one owner's holdings at `as_of_ts`."""
    return lookups.lookup(
        _history(spark, folder), ASSETS, {"owner_id": owner_id}, as_of_ts
    )


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current versions, with the count of current versions per owner."""
    current = lookups.get_current_with_counts(_history(spark, folder), ASSETS)
    return current.select(*ASSETS.primary_key, "asset_info", "current_versions")


def snapshot_as_of(
    spark: SparkSession, folder: str, as_of_ts: datetime = NEW_YEAR
) -> DataFrame:
    """Return a snapshot of every owner's holdings at `as_of_ts`."""
    return lookups.select_versions(
        lookups.as_of(_history(spark, folder), as_of_ts), ASSETS
    )


def snapshot_time_clustered(
    spark: SparkSession, folder: str, as_of_ts: datetime = NEW_YEAR
) -> DataFrame:
    """Publish the history clustered by time, then read the snapshot at `as_of_ts` using data skipping."""
    target = new_work_dir(spark, "by-time")
    clustered = publish_by_time(
        spark, history=_history(spark, folder), spec=ASSETS, target=target
    )
    return lookups.select_versions(lookups.as_of(clustered.read(), as_of_ts), ASSETS)


def snapshot_diff(
    spark: SparkSession,
    folder: str,
    old_ts: datetime = MIDYEAR,
    new_ts: datetime = NEW_YEAR,
) -> DataFrame:
    """Return the owners whose holding was added, removed or changed between two timestamps."""
    return reports.diff_snapshots(_history(spark, folder), ASSETS, old_ts, new_ts)


def as_of_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join each probe to all of its owner's versions valid at the probe timestamp."""
    probes = _load_probes(spark, folder)
    joined = lookups.join_as_of(probes, "probe_ts", _history(spark, folder), ASSETS)
    return joined.select(*probes.columns, "source_id", START, "asset_info")


def as_of_last_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per probe: its owner's latest version started by `probe_ts`, and whether it was still valid."""
    joined = lookups.join_last_known(
        _load_probes(spark, folder), "probe_ts", _history(spark, folder), ASSETS
    )
    return joined.select("probe_id", "source_id", START, "asset_info", "still_valid")


def as_of_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate probe counts and amounts by month and the asset held at `probe_ts`, counting each probe once."""
    probes = _load_probes(spark, folder, "amount")
    totals = reports.aggregate_monthly_totals(
        probes, "probe_ts", "amount", _history(spark, folder), ASSETS
    )
    renamed = totals.withColumnsRenamed({"facts": "probes", "holders": "owners"})
    return renamed.withColumn("amount", col("amount").cast("decimal(28,2)"))


def as_of_portfolio_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the assets each probe's owner held at `probe_ts`, accounting for creates, deletes and transfers."""
    changes = load(spark, folder, "asset_changes")
    source = load(spark, folder, "item_assets")
    probes = _load_probes(spark, folder)
    counts = source_rows.count_owned_rows_as_of(
        probes, "probe_ts", changes, source, SNAPSHOT_TIME, "id", "owner_id"
    )
    return counts.select("probe_id", col("held").alias("assets_held"))


def probe_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probes whose as-of result changes when backdated and postdated registrations are applied."""
    changes = load(spark, folder, "asset_changes")
    restated = lookups.find_restated_facts(
        _load_probes(spark, folder), "probe_ts", changes, ASSETS, "registered_at"
    )
    info_cols = (
        col(f"{timeline}.asset_info").alias(f"{timeline}_info")
        for timeline in ("captured", "registered")
    )
    return restated.select("probe_id", "owner_id", *info_cols)


def period_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize every owner's holding at the start of each reporting period."""
    periods = load(spark, folder, "report_periods")
    target = new_work_dir(spark, "period-snapshots")
    return snapshot_periods(
        spark, rows=_history(spark, folder), periods=periods, spec=ASSETS, target=target
    ).read()


def period_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate holding duration and owner count by reporting period and asset value."""
    holdings = reports.aggregate_period_holdings(
        _history(spark, folder), ASSETS, load(spark, folder, "report_periods")
    )
    return holdings.withColumnRenamed("holders", "owners")


def daily_holder_counts(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 2, 28),
) -> DataFrame:
    """Count the owners with a holding at the start of each day, and the versions opened and closed that day."""
    counts = reports.daily_holder_counts(
        _history(spark, folder), ASSETS, first_day, last_day
    )
    return counts.withColumnRenamed("holders", "owners")


def version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's versions with their version number, previous value and duration."""
    return reports.build_version_timeline(_history(spark, folder), ASSETS)


def temporal_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join asset and wallet versions by owner and return the intervals in which both were valid."""
    wallet_events = flatten_images(load(spark, folder, "wallet_changes"), WALLETS)
    wallets = reports.build_event_intervals(
        wallet_events, WALLETS, "wallet_start", "wallet_end"
    )
    wallets = materialize(wallets.drop("tags").withColumnRenamed("seq", "wallet_seq"))
    assets = Intervals(lookups.select_versions(_history(spark, folder), ASSETS))
    overlaps = join_overlapping(
        assets, Intervals(wallets, "wallet_start", "wallet_end"), ["owner_id"]
    )
    value_cols = ("currency", "asset_info", "status", "balance")
    return overlaps.select(
        *ASSETS.primary_key, "wallet_seq", *value_cols, "from_ts", "to_ts"
    )
