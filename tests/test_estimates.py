"""Tests that compare sketches with exact values, and forecasts with naive baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr

from pastward.functions.time import DAY_MS, HOUR_MS, epoch_millis
from pastward.operators import forecasts, sketches
from pastward.plans.datasets import load
from tests.support import HISTORY, at, collect_multiset, create_df, version

ACTIVITY_SCHEMA = "op string, owner_id bigint, ts_ms bigint"
MARCH, MAY, MID_MAY, JUNE = (
    datetime(2025, *month_day) for month_day in ((3, 1), (5, 1), (5, 15), (6, 1))
)
TWO_WEEKS = timedelta(days=14)


@pytest.fixture(scope="module")
def changes(spark, data_folder):
    return load(spark, f"{data_folder}/sf0.1", "asset_changes")


def assert_percentiles(row, values):
    for percentile in sketches.PERCENTILES:
        estimate = row[f"p{percentile}_ms"]
        assert sum(value < estimate for value in values) <= (
            percentile + 1
        ) / 100 * len(values)
        assert sum(value <= estimate for value in values) >= (
            percentile - 1
        ) / 100 * len(values)


def area_under_curve(scores, labels):
    """Return the ROC AUC: the probability that a positive example scores above a negative one."""
    counts_by_score = defaultdict(Counter)
    negatives_below = 0
    concordant_pairs = 0
    for score, label in zip(scores, labels):
        counts_by_score[score][label] += 1
    for _, counts in sorted(counts_by_score.items()):
        concordant_pairs += counts[True] * (negatives_below + counts[False] / 2)
        negatives_below += counts[False]
    return concordant_pairs / (negatives_below * sum(labels))


def test_rolling_activity_approximates_distinct_key_counts(spark):
    rng = random.Random(1)
    days = [0, 1, 2, 6, 7, 29, 30, 31, 90]
    events = [
        (rng.choice("cudr"), rng.randrange(40_000), rng.choice(days) * DAY_MS + 5)
        for _ in range(120_000)
    ]
    events += [("d", 17, 5)] * 60_000
    daily_activity_df = sketches.aggregate_daily_activity(
        create_df(spark, ACTIVITY_SCHEMA, events), "owner_id"
    )
    estimates = (
        sketches.aggregate_rolling_activity(daily_activity_df, (1, 7, 30), "owners")
        .orderBy("day")
        .collect()
    )
    assert [row.day for row in estimates] == [at(day * DAY_MS).date() for day in days]
    for row, day in zip(estimates, days):
        for window_days in (1, 7, 30):
            active_owners = {
                owner
                for op, owner, ts_ms in events
                if op != "r" and 0 <= day - ts_ms // DAY_MS < window_days
            }
            assert row[f"owners_{window_days}d"] == pytest.approx(
                len(active_owners), rel=0.05
            )


def test_lag_percentiles(spark):
    rng = random.Random(2)
    lags = {
        0: [int(rng.paretovariate(0.7)) - 40 for _ in range(50_000)],
        DAY_MS: [7],
        2 * DAY_MS: [3] * 98 + [9, 10],
    }
    lags_df = create_df(
        spark,
        "ts_ms bigint, lag_ms bigint",
        [(day, lag) for day, values in lags.items() for lag in values],
    )
    for row, values in zip(
        sketches.compute_daily_lag_percentiles(lags_df).orderBy("day").collect(),
        lags.values(),
        strict=True,
    ):
        assert (row.envelopes, row.max_ms) == (len(values), max(values))
        assert_percentiles(row, values)


def test_lifetime_percentiles_exclude_open_and_inverted_versions(spark):
    history = [version(n, 17, 5, "A", 5 + n) for n in range(-5, 300)] + [
        version(1, 1, 5, "A", None)
    ]
    (row,) = sketches.compute_lifetime_percentiles(
        create_df(spark, HISTORY, history)
    ).collect()
    assert (row.month, row.op_type, row.versions) == (at(0).date(), "c", 300)
    assert_percentiles(row, range(300))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {17: 100_000, 1: 1_600, 2: 800} | dict.fromkeys(range(100, 200_000), 1)
    events = [("u", owner, 0) for owner, count in counts.items() for _ in range(count)]
    random.Random(3).shuffle(events)
    heavy_hitters = sketches.find_heavy_hitters(
        create_df(spark, ACTIVITY_SCHEMA, events), "owner_id", 0.004
    ).collect()
    assert {row.owner_id for row in heavy_hitters} == {17, 1}
    for row in heavy_hitters:
        assert row.month_events == len(events)
        assert row.estimated_events == pytest.approx(
            counts[row.owner_id], abs=len(events) / 1000
        )


def test_change_probabilities_match_baseline_auc_and_are_calibrated_without_data_leakage(
    changes,
):
    cutoff_ms = epoch_millis(MID_MAY)
    predictions_df = forecasts.predict_change_probabilities(
        changes, "owner_id", MID_MAY, TWO_WEEKS
    )
    recent_df = changes.filter(
        col("op").isin("c", "u", "d")
        & col("ts_ms").between(cutoff_ms - 28 * DAY_MS, cutoff_ms - 1)
    )
    counts = dict(recent_df.groupBy("owner_id").count().collect())
    rows = predictions_df.collect()
    labels = [row.changed for row in rows]
    probabilities = [row.probability for row in rows]
    baseline_auc = area_under_curve(
        [counts.get(row.owner_id, 0) for row in rows], labels
    )
    assert area_under_curve(probabilities, labels) >= baseline_auc - 0.02
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.1)

    past_only_predictions_df = forecasts.predict_change_probabilities(
        changes.filter(col("ts_ms") < cutoff_ms), "owner_id", MID_MAY, TWO_WEEKS
    )
    assert collect_multiset(
        past_only_predictions_df, "owner_id", "probability"
    ) == collect_multiset(predictions_df, "owner_id", "probability")


def test_change_probabilities_without_training_data(spark):
    events_df = create_df(
        spark,
        ACTIVITY_SCHEMA,
        [("c", 1, epoch_millis(MID_MAY) - 1), ("c", 2, epoch_millis(MID_MAY))],
    )
    assert collect_multiset(
        forecasts.predict_change_probabilities(
            events_df, "owner_id", MID_MAY, TWO_WEEKS
        )
    ) == Counter([(1, False, 0.5)])


def test_hourly_forecast_error_is_comparable_to_hour_of_week_baseline(changes):
    counts = Counter(
        dict(changes.groupBy(expr(f"ts_ms div {HOUR_MS}")).count().collect())
    )
    train_start, test_start, test_end = (
        epoch_millis(timestamp) // HOUR_MS for timestamp in (MARCH, MAY, JUNE)
    )
    hour_of_week_means = {
        slot: mean(
            counts[hour]
            for hour in range(train_start, test_start)
            if hour % 168 == slot
        )
        for slot in range(168)
    }
    rows = (
        forecasts.forecast_hourly_volume(changes, MARCH, MAY, JUNE)
        .orderBy("hour_start")
        .collect()
    )
    assert [row.actual for row in rows] == [
        counts[hour] for hour in range(test_start, test_end)
    ]
    baseline_mae = mean(
        abs(counts[hour] - hour_of_week_means[hour % 168])
        for hour in range(test_start, test_end)
    )
    assert mean(abs(row.actual - row.expected) for row in rows) <= 1.1 * baseline_mae


def test_hourly_forecast_flags_outage_and_spike(spark):
    outage_hour = MAY + timedelta(hours=5)
    spike_hour = MAY + timedelta(hours=9)
    volumes = {MARCH + timedelta(hours=hour): 4 for hour in range(92 * 24)} | {
        outage_hour: 0,
        spike_hour: 500,
    }
    events = [
        ("u", 1, epoch_millis(hour))
        for hour, count in volumes.items()
        for _ in range(count)
    ]
    anomalies_df = forecasts.forecast_hourly_volume(
        create_df(spark, ACTIVITY_SCHEMA, events), MARCH, MAY, JUNE
    ).filter("unusual")
    assert collect_multiset(anomalies_df) == Counter(
        [(outage_hour, 0, 4.0, True), (spike_hour, 500, 4.0, True)]
    )
