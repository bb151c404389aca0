"""Approximate metrics and forecasts for operating the change feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pastward.jobs.reporting import summarize_activity
from pastward.operators import forecasts, sketches
from pastward.operators.envelopes import compute_capture_lags
from pastward.plans.datasets import SNAPSHOT_TIME, load
from pastward.session import new_work_dir


def approx_active_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily owner sketches and use them to estimate distinct active owners over 1-, 7- and 30-day windows."""
    changes = load(spark, folder, "asset_changes")
    summaries = summarize_activity(
        spark, events=changes, key="owner_id", target=new_work_dir(spark, "activity")
    )
    return sketches.aggregate_rolling_activity(summaries.read(), (1, 7, 30), "owners")


def approx_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source database commit and its capture."""
    return sketches.compute_daily_lag_percentiles(
        compute_capture_lags(load(spark, folder, "cdc_envelopes"))
    )


def approx_version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate version lifetime percentiles by start month and the operation that opened the version."""
    return sketches.compute_lifetime_percentiles(load(spark, folder, "asset_history"))


def approx_hot_owners(
    spark: SparkSession, folder: str, min_share: float = 0.004
) -> DataFrame:
    """Find owners with approximately `min_share` or more of a month's events, using bounded memory."""
    return sketches.find_heavy_hitters(
        load(spark, folder, "asset_changes"), "owner_id", min_share
    )


def owner_change_model(
    spark: SparkSession, folder: str, as_of_ts: datetime = datetime(2025, 5, 15)
) -> DataFrame:
    """Predict each owner's change probability for the two weeks from `as_of_ts`, to plan refreshes and caching."""
    return forecasts.predict_change_probabilities(
        load(spark, folder, "asset_changes"), "owner_id", as_of_ts, timedelta(days=14)
    )


def change_volume_baseline(
    spark: SparkSession,
    folder: str,
    train_from: datetime = SNAPSHOT_TIME,
    forecast_from: datetime = datetime(2025, 5, 1),
    forecast_to: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Compare hourly event counts with a baseline trained on earlier weeks, flagging likely outages and spikes."""
    return forecasts.forecast_hourly_volume(
        load(spark, folder, "asset_changes"), train_from, forecast_from, forecast_to
    )
