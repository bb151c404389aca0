"""Train a random forest with Spark ML and compile it to a SQL expression that also works on array elements."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col

from pastward.session import new_work_dir


@dataclass(frozen=True)
class Split:
    """Decision tree node that routes rows with `feature` <= `threshold` to `low` and all others to `high`.

    A leaf is a float holding its fraction of positive examples.
    """

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


def _build_tree(
    nodes: dict[int, Row], feature_cols: Sequence[str], node_id: int = 0
) -> Split | float:
    node = nodes[node_id]
    if node.leftChild < 0:
        return sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)
    low, high = (
        _build_tree(nodes, feature_cols, child_id)
        for child_id in (node.leftChild, node.rightChild)
    )
    return Split(
        feature_cols[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold[0],
        low,
        high,
    )


def train_forest(
    examples: DataFrame, feature_cols: Sequence[str], num_trees: int, max_depth: int
) -> list[Split | float]:
    """Train a random forest to predict a 0/1 `label` from the numeric `feature_cols` and return its trees."""
    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in feature_cols))
    )
    train_df = examples.select(
        feature_vector.alias("features"), col("label").cast("double")
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
    ).fit(train_df)
    return extract_trees(examples.sparkSession, forest, feature_cols)


def extract_trees(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_cols: Sequence[str],
) -> list[Split | float]:
    """Extract the trees of a fitted forest. Spark ML exposes their nodes to Python only through the saved model."""
    forest.write().save(path := new_work_dir(spark, "forest"))
    nodes_by_tree = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    ):
        nodes_by_tree[tree_id][node.id] = node
    return [
        _build_tree(nodes_by_tree[tree_id], feature_cols)
        for tree_id in sorted(nodes_by_tree)
    ]


def forest_to_sql(trees: Sequence[Split | float], struct_name: str) -> str:
    """Return a SQL expression for the trees' mean prediction, reading features from the struct `struct_name`."""

    def tree_to_sql(tree: Split | float) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({struct_name}.{tree.feature} <= {tree.threshold!r}D, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"({' + '.join(map(tree_to_sql, trees))}) / {len(trees)}"
