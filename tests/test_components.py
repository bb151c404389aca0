"""Test that connected components are exact regardless of graph diameter."""

import random
from collections import Counter

from pyspark.sql.functions import col

from pastward.operators.components import connected_components
from tests.support import collect_multiset, create_df


def test_components_match_naive_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)]
    edges += [(1000, leaf) for leaf in range(1001, 1090)] + [(2**63 - 1, -(2**63))] * 3
    component_by_node = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (5000, 5000), (5001, None)])
    )
    assert collect_multiset(components_df) == Counter(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(3000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    assert collect_multiset(connected_components(edges_df), "component", "size") == {
        (0, 3001): 3001
    }
