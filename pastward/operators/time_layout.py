"""Clusters a history table for data skipping, so point-in-time queries scan little more than the rows they return.

Spark can skip Parquet data using min/max statistics on integer columns but not on TIMESTAMP_NTZ columns, so the
validity interval is also stored as integers. Sorting by start time alone would only skip versions that start later,
because one long-lived version prevents a whole page of expired versions from being skipped. Versions are therefore
bucketed by duration first. Within a bucket, start order closely matches end order, so data both before and after the
query timestamp is skipped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, log, when

from pastward.functions.time import timestamp_literal, duration_micros, to_micros
from pastward.spec import END, START, TableSpec

START_US, END_US = "start_us", "end_us"
# Duration bucket: 0 for up to one hour, plus one for each 4x increase in duration, and -1 for open versions.
LIFETIME = "lifetime"

_OPEN_END_US = 2**63 - 1
_MIN_LIFETIME_US = duration_micros(timedelta(hours=1))


def cluster_by_time(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `lifetime`, `start_us` and `end_us`, then range-partition and sort by the first two.

    Many versions can share a start time, such as those from a snapshot, so partitioning also uses the primary key.
    """
    start, end = to_micros(START), to_micros(END)
    lifetime_bucket = ceil(
        log(4.0, greatest((end - start) / _MIN_LIFETIME_US, lit(1.0)))
    ).cast("int")
    bucketed = history.withColumns(
        {
            START_US: start,
            END_US: coalesce(end, lit(_OPEN_END_US)),
            LIFETIME: when(end.isNull(), -1).otherwise(lifetime_bucket),
        }
    )
    return bucketed.repartitionByRange(
        LIFETIME, START_US, *spec.primary_key
    ).sortWithinPartitions(LIFETIME, START_US)


def clustered_valid_at(as_of: datetime) -> Column:
    """Return a predicate for versions of a clustered history valid at `as_of`. Both comparisons are pushed down."""
    as_of_us = to_micros(timestamp_literal(as_of))
    return (col(START_US) <= as_of_us) & (col(END_US) > as_of_us)
