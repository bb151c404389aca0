"""Forecasts per-key change probability and hourly event volume from the change log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
)

from pastward.functions.arithmetic import floor_div
from pastward.functions.time import (
    DAY_MS,
    HOUR_MS,
    epoch_millis,
    from_millis,
    duration_millis,
)
from pastward.operators.events import filter_change_events
from pastward.session import materialize
from pastward.spec import DELETE

_LOOKBACK_DAYS = (7, 28)
_FEATURES = (
    *(f"events_{days}d" for days in _LOOKBACK_DAYS),
    "events",
    "idle_days",
    "ended_on_delete",
)
_REGULARISATION = 0.01
_PROBABILITY_DIGITS = 6
_PRIOR_WEEKS = 16
_ANOMALY_FACTOR = 2


def _build_key_features(
    events: DataFrame, key: str, as_of_ms: int, horizon_ms: int
) -> DataFrame:
    """Build per-key features from events before `as_of_ms`, and the `changed` label from the next `horizon_ms`."""
    ts = col("ts_ms")
    is_past = ts < as_of_ms
    last_event_ms = F.max(when(is_past, ts))
    lookback_filters = {
        days: is_past & (ts >= as_of_ms - days * DAY_MS) for days in _LOOKBACK_DAYS
    }
    features = (
        events.filter(ts < as_of_ms + horizon_ms)
        .groupBy(key)
        .agg(
            *(
                log1p(count_if(in_lookback)).alias(f"events_{days}d")
                for days, in_lookback in lookback_filters.items()
            ),
            log1p(count_if(is_past)).alias("events"),
            log1p(least((as_of_ms - last_event_ms) / DAY_MS, lit(365))).alias(
                "idle_days"
            ),
            last_event_ms.eqNullSafe(F.max(when(is_past & (col("op") == DELETE), ts)))
            .cast("double")
            .alias("ended_on_delete"),
            bool_or(~is_past).alias("changed"),
        )
    )
    keys_with_history = features.filter(col("events") > 0)
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        keys_with_history
    )


def predict_change_probabilities(
    events: DataFrame, key: str, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the `probability` that each key seen before `as_of` changes within `horizon`; `changed` is the outcome.

    A logistic regression is trained on features from one horizon earlier, so all labels are known by `as_of`.
    If the training data lacks either class, every key gets the smoothed base rate.
    """
    changes = filter_change_events(events)
    as_of_ms = epoch_millis(as_of)
    horizon_ms = duration_millis(horizon)
    training_features = _build_key_features(
        changes, key, as_of_ms - horizon_ms, horizon_ms
    )
    training_data = materialize(
        training_features.select(
            "features", col("changed").cast("double").alias("label")
        )
    )
    num_examples, num_positives = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    scoring_features = _build_key_features(changes, key, as_of_ms, horizon_ms)
    if num_positives in (0, num_examples):
        return scoring_features.select(
            key,
            "changed",
            lit((num_positives + 1) / (num_examples + 2)).alias("probability"),
        )
    model = LogisticRegression(regParam=_REGULARISATION, maxIter=25).fit(training_data)
    # Score manually: the fitted model references its session, which is not serializable once it has observed metrics.
    margin = sum(
        col(name) * weight
        for name, weight in zip(_FEATURES, model.coefficients.toArray().tolist())
    )
    probability = F.round(1 / (1 + exp(-margin - model.intercept)), _PROBABILITY_DIGITS)
    return scoring_features.select(key, "changed", probability.alias("probability"))


def forecast_hourly_volume(
    events: DataFrame,
    train_from: datetime,
    forecast_from: datetime,
    forecast_to: datetime,
) -> DataFrame:
    """Return hourly `actual` and `expected` event counts and an `unusual` flag for [`forecast_from`, `forecast_to`).

    The forecast is trained only on the hours in [`train_from`, `forecast_from`). A few weeks of data give a noisy
    mean for each hour of the week, so it is shrunk toward a prior: the hour-of-day mean times a day-of-week factor.
    """
    start_hour, split_hour, end_hour = (
        epoch_millis(ts) // HOUR_MS for ts in (train_from, forecast_from, forecast_to)
    )
    events_in_range = events.filter(
        (col("ts_ms") >= start_hour * HOUR_MS) & (col("ts_ms") < end_hour * HOUR_MS)
    )
    counts = events_in_range.select(
        floor_div("ts_ms", HOUR_MS).alias("hour"), lit(1).alias("events")
    )
    all_hours = events.sparkSession.range(start_hour, end_hour).select(
        col("id").alias("hour"), lit(0).alias("events")
    )
    hourly_counts = (
        counts.union(all_hours).groupBy("hour").agg(F.sum("events").alias("actual"))
    )

    # From here on there is one row per calendar hour.
    training_count = when(col("hour") < split_hour, col("actual"))
    hour_of_week = pmod("hour", lit(7 * 24))
    hour_of_day = pmod("hour", lit(24))
    hour_of_week_window, hour_of_day_window, weekday_window = (
        Window.partitionBy(expr)
        for expr in (hour_of_week, hour_of_day, floor_div(hour_of_week, 24))
    )
    with_hour_mean = hourly_counts.withColumns(
        {"_hour_level": avg(training_count).over(hour_of_day_window)}
    )
    # Every weekday contains each hour of the day, so averaging its hour-of-day means gives the overall mean.
    weekday_factor = try_divide(
        avg(training_count).over(weekday_window),
        avg("_hour_level").over(weekday_window),
    )
    prior = coalesce(col("_hour_level") * coalesce(weekday_factor, lit(1.0)), lit(0.0))
    observed_total = coalesce(F.sum(training_count).over(hour_of_week_window), lit(0))
    num_weeks = count(training_count).over(hour_of_week_window)
    forecast = with_hour_mean.withColumn(
        "expected", (observed_total + _PRIOR_WEEKS * prior) / (num_weeks + _PRIOR_WEEKS)
    )

    actual = col("actual")
    expected = col("expected")
    is_anomaly = (actual > expected * _ANOMALY_FACTOR) | (
        actual < expected / _ANOMALY_FACTOR
    )
    return forecast.filter(col("hour") >= split_hour).select(
        from_millis(col("hour") * HOUR_MS).alias("hour_start"),
        actual,
        expected,
        is_anomaly.alias("unusual"),
    )
