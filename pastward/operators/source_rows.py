"""Tracks source table rows through the change log by source ID rather than business key.

`source` is always a snapshot of the table from before the start of the log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from pastward.functions.time import date_from_millis, from_millis, timestamp_literal
from pastward.operators.constraints import filter_valid_events
from pastward.operators.events import filter_change_events, deduplicate
from pastward.operators.grouping import get_latest_per_key
from pastward.operators.intervals import scan_as_of
from pastward.operators.timeline import Timeline, lag_value, running_sum
from pastward.session import materialize
from pastward.spec import CAPTURE_ORDER, CREATE, DELETE, UPDATE, TableSpec


def get_latest_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest valid event per key in arrival order, which determines the key's current state."""
    return get_latest_per_key(
        filter_valid_events(events, spec).select("seq", *spec.content),
        spec.key,
        ["seq"],
    )


def compute_daily_net_changes(
    events: DataFrame, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one `net_op` per source row and `day` on which its closing state differs from its opening state.

    A net delete keeps the row's previous business key and has null attributes.
    """
    row_spec = spec.keyed_by(spec.source_id)
    values = struct(*row_spec.attributes)
    closing = when(col("op") != DELETE, values).alias("closing")
    dated_events = filter_valid_events(events, row_spec).select(
        spec.source_id, date_from_millis("ts_ms").alias("day"), *CAPTURE_ORDER, closing
    )
    daily_states = get_latest_per_key(
        dated_events, [spec.source_id, "day"], CAPTURE_ORDER
    ).drop(*CAPTURE_ORDER)
    states = daily_states.unionByName(
        source.select(spec.source_id, values.alias("closing")), allowMissingColumns=True
    )
    # Each source row now has at most one state per calendar day, preceded by its snapshot state with a null day.
    transitions = states.withColumn(
        "opening",
        lag("closing").over(Window.partitionBy(spec.source_id).orderBy("day")),
    )
    opening, closing = col("opening"), col("closing")
    return transitions.filter(
        col("day").isNotNull() & ~opening.eqNullSafe(closing)
    ).select(
        spec.source_id,
        "day",
        when(opening.isNull(), CREATE)
        .when(closing.isNull(), DELETE)
        .otherwise(UPDATE)
        .alias("net_op"),
        *(
            (coalesce(closing, opening) if name in spec.key else closing)[name].alias(
                name
            )
            for name in row_spec.attributes
        ),
    )


def _build_ownership_timeline(
    changes: DataFrame,
    source: DataFrame,
    id_col: str,
    owner_col: str,
    sized_by: DataFrame,
) -> Timeline:
    """Build each source row's timeline in capture order, with the owner before (`former`) and after (`holder`) each event.

    The snapshot row has a null timestamp and sorts first.
    """
    new_owner = when(col("op") != DELETE, col(owner_col)).alias("holder")
    owner_events = changes.select(id_col, "op", *CAPTURE_ORDER, new_owner)
    combined = owner_events.unionByName(
        source.select(id_col, col(owner_col).alias("holder")), allowMissingColumns=True
    )
    return Timeline.of(combined, [id_col], CAPTURE_ORDER, sized_by).scan(
        former=lag_value("holder")
    )


def find_transfers(
    events: DataFrame, source: DataFrame, spec: TableSpec, owner_col: str
) -> DataFrame:
    """Return the updates that change a source row's owner, numbered per source row in `hop`."""
    id_col = spec.source_id
    changes = filter_change_events(events).filter(col(id_col).isNotNull())
    ownership = _build_ownership_timeline(
        deduplicate(changes, spec), source, id_col, owner_col, changes
    )
    is_transfer = (col("op") == UPDATE) & (col("former") != col("holder"))
    numbered = ownership.scan(hop=running_sum(is_transfer.cast("int"))).rows
    return numbered.filter(is_transfer).select(
        id_col,
        "hop",
        "seq",
        col("former").alias("from_owner"),
        col("holder").alias("to_owner"),
        from_millis("ts_ms").alias("transfer_ts"),
    )


def count_owned_rows_as_of(
    facts: DataFrame,
    as_of_col: str,
    events: DataFrame,
    source: DataFrame,
    snapshot_time: datetime,
    id_col: str,
    owner_col: str,
) -> DataFrame:
    """Return each distinct fact with `held`, the number of source rows its owner had as of the fact's timestamp.

    `held` is null if the owner or timestamp is null, or if the fact predates the snapshot. The count is a running
    sum of deltas: each ownership change contributes +1 to the new owner and -1 to the previous one.
    """
    changes = filter_change_events(events).filter(col(id_col).isNotNull())
    ownership = _build_ownership_timeline(
        changes, source, id_col, owner_col, changes
    ).rows
    delta_pair = array(
        struct(col("holder").alias(owner_col), lit(1).alias("step")),
        struct(col("former").alias(owner_col), lit(-1).alias("step")),
    )
    effective_time = greatest(
        from_millis("ts_ms"), timestamp_literal(snapshot_time)
    ).alias("since")
    deltas = ownership.filter(~col("holder").eqNullSafe(col("former"))).select(
        effective_time, inline(delta_pair)
    )
    net_deltas = (
        deltas.filter(col(owner_col).isNotNull())
        .groupBy(owner_col, "since")
        .agg(F.sum("step").alias("step"))
    )
    with_counts = scan_as_of(
        facts,
        as_of_col,
        materialize(net_deltas),
        "since",
        None,
        [owner_col],
        held=running_sum("change.step"),
    )
    is_count_known = col(owner_col).isNotNull() & (
        col(as_of_col) >= timestamp_literal(snapshot_time)
    )
    return with_counts.withColumn("held", when(is_count_known, col("held")))
