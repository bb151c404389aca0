"""Conversions between Unix epoch values and UTC timestamps stored as TIMESTAMP_NTZ.

Unlike Spark's `timestamp_millis` and `date_trunc`, these are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    expr,
    timestamp_add,
    timestamp_diff,
    to_date,
    trunc,
    unix_date,
    unix_micros,
)

from pastward.functions.arithmetic import floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1)

# Epoch millisecond bounds for the years 1 to 9999, which every database and client can represent.
FIRST_MS, LAST_MS = (
    (dt - _EPOCH) // timedelta(milliseconds=1) for dt in (datetime.min, datetime.max)
)


def _as_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Returns a TIMESTAMP_NTZ literal. Naive datetimes are treated as UTC."""
    return expr(f"TIMESTAMP_NTZ '{_as_utc(dt).isoformat(sep=' ')}'")


def epoch_millis(dt: datetime) -> int:
    return (_as_utc(dt) - _EPOCH) // timedelta(milliseconds=1)


def duration_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def duration_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_millis(ms: Column | str) -> Column:
    return timestamp_add("MILLISECOND", ms, timestamp_literal(_EPOCH))


def from_micros(us: Column | str) -> Column:
    return timestamp_add("MICROSECOND", us, timestamp_literal(_EPOCH))


def to_micros(ts: Column | str) -> Column:
    return timestamp_diff("MICROSECOND", timestamp_literal(_EPOCH), ts)


def to_millis(ts: Column | str) -> Column:
    """Converts a timestamp to epoch milliseconds, rounding down."""
    return floor_div(to_micros(ts), 1000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Returns the milliseconds from `start` to `end`, truncated toward zero."""
    return timestamp_diff("MILLISECOND", start, end)


def truncate_to_second(ts: Column | str) -> Column:
    """Rounds a timestamp down to the second."""
    return timestamp_add(
        "SECOND", floor_div(to_micros(ts), 1_000_000), timestamp_literal(_EPOCH)
    )


def date_from_millis(ms: Column | str) -> Column:
    """Converts epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def midnight_millis(day: Column | str) -> Column:
    return unix_date(day).cast("bigint") * DAY_MS


def truncate_to_month(ts: Column | str) -> Column:
    """Returns the first day of the month for a timestamp or date."""
    return trunc(to_date(ts), "month")


def utc_now() -> Column:
    return from_micros(unix_micros(current_timestamp()))
