"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from pastward.operators.grouping import join_lookup
from pastward.session import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `leader`: the node with the lowest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    labels = leaders.selectExpr(f"node AS {column}", "leader AS _label")
    return (
        join_lookup(df, labels, [column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (its lowest node) and component `size` for each `node` with an edge (`a`, `b`) to another.

    Each iteration merges every node into a pseudo-random neighbour, which shrinks the graph by a constant factor
    regardless of its diameter. Labels are then propagated back from the smallest graph to the largest.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = _min_hash_neighbours(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            )
        )

    labels = contractions.pop()
    while contractions:
        labels = _relabel_nodes(contractions.pop(), "leader", labels)
    labels = materialize(labels)
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(labels, component_stats, ["leader"]).drop("leader")
