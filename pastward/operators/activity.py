"""Change log activity metrics: sliding-window event counts and per-key sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pastward.functions.arithmetic import floor_div
from pastward.functions.time import from_millis, duration_millis
from pastward.operators.events import filter_change_events
from pastward.spec import CHANGE_OPS, CREATE, DELETE, UPDATE


def change_rates(events: DataFrame, length: timedelta, slide: timedelta) -> DataFrame:
    """Count creates, updates, deletes and other events in sliding windows over a batch or streaming DataFrame."""
    window = F.window(
        from_millis("ts_ms"),
        f"{duration_millis(length)} milliseconds",
        f"{duration_millis(slide)} milliseconds",
    )
    op = col("op")
    counts = events.groupBy(window).agg(
        count_if(op == CREATE).alias("creates"),
        count_if(op == UPDATE).alias("updates"),
        count_if(op == DELETE).alias("deletes"),
        count_if(~op.isin(*CHANGE_OPS).eqNullSafe(True)).alias("others"),
    )
    return counts.select(
        col("window.start").alias("window_start"),
        "creates",
        "updates",
        "deletes",
        "others",
    )


def activity_spans(
    events: DataFrame, keys: tuple[str, ...], gap: timedelta
) -> DataFrame:
    """Pre-aggregate each key's changes into time buckets of length `gap`. A bucket never spans multiple sessions."""
    buckets = filter_change_events(events).groupBy(
        *keys, floor_div("ts_ms", duration_millis(gap)).alias("_stretch")
    )
    return buckets.agg(
        from_millis(F.min("ts_ms")).alias("session_start"),
        from_millis(F.max("ts_ms")).alias("session_end"),
        count("*").alias("events"),
        count_if(col("op") == DELETE).alias("deletes"),
    ).drop("_stretch")


def merge_sessions(
    spans: DataFrame, keys: tuple[str, ...], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge activity spans and existing sessions that are at most `gap` apart into sessions.

    Each key has at most one span and one session per `gap` of calendar time, regardless of its event count.
    """
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        col("session_start") <= previous_max_end + lit(gap)
    ).eqNullSafe(True)
    with_session_starts = spans.withColumn(
        "_opens", when(~continues_session, col("session_start"))
    )
    sessions = with_session_starts.withColumn(
        "_session", F.max("_opens").over(window)
    ).groupBy(*keys, "_session")
    return sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("deletes").alias("deletes"),
        *aggregates,
    ).drop("_session")
