"""Groups source ids and owners that are transitively linked in the change log, using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from pastward.operators.components import connected_components
from pastward.operators.events import filter_change_events
from pastward.operators.grouping import join_lookup
from pastward.operators.timeline import lead_value, scan
from pastward.spec import CREATE, DELETE, TableSpec


def build_rekey_lineages(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `lineage_id` and `lineage_size` for each source id involved in a primary key change.

    CDC emits such a change as a delete immediately followed by a create with the same business key and timestamp.
    """
    id_col = spec.source_id
    changes = filter_change_events(events).select(*spec.identity, "seq", "op", "ts_ms")
    create_event = when(col("op") == CREATE, struct(id_col, "ts_ms"))
    with_next = scan(changes, spec.key, ["seq"], _next=lead_value(create_event))
    rekeys = with_next.filter(
        (col("op") == DELETE) & (col("ts_ms") == col("_next.ts_ms"))
    )
    edges = rekeys.select(
        col(id_col).alias("a"), col("_next")[id_col].alias("b")
    ).dropna()
    return connected_components(edges).select(
        col("node").alias(id_col),
        col("component").alias("lineage_id"),
        col("size").alias("lineage_size"),
    )


def find_owner_groups(holdings: DataFrame, id_col: str, owner_col: str) -> DataFrame:
    """Group owners connected through shared source rows, returning `group_id` and `group_size` for each owner.

    Each owner of a row is linked to the row's minimum owner, which gives the same components as linking every pair.
    """
    row_owners = holdings.select(id_col, owner_col).dropna().distinct()
    by_row = row_owners.groupBy(id_col).agg(
        F.min(owner_col).alias("b"), count("*").alias("_owners")
    )
    edges = join_lookup(row_owners, by_row.filter(col("_owners") > 1), [id_col]).select(
        col(owner_col).alias("a"), "b"
    )
    groups = connected_components(edges).withColumnRenamed("node", owner_col)
    return (
        holdings.select(owner_col)
        .distinct()
        .join(groups, owner_col, "left")
        .select(
            owner_col,
            coalesce("component", owner_col).alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
