"""Approximate nearest neighbours by inner product, using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

For each curve, vectors are projected to a few dimensions, shifted, range-partitioned by Hilbert key and numbered in
sort order. Each query is scored against a window of rows around its key on each curve, and the top matches from all
windows are merged. The required window size depends on the data, so it is calibrated against exact searches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from pastward.llm.arrays import spread
from pastward.llm.hilbert import hilbert_keys
from pastward.llm.tasks import Columns, map_batches, map_groups
from pastward.session import materialize

_AXES, _BITS = 12, 5
_QUERIES_PER_TILE = 1024
_ROWS_PER_TILE = 4096
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dim))
    matrix[spread(pc.list_value_length(embeddings).to_numpy())] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _search_top_k(
    queries: pa.Table | pa.RecordBatch,
    corpus: pa.Table | pa.RecordBatch,
    k: int,
    dim: int,
) -> Columns:
    """Return the top `k` matches per query, excluding self-matches. Scores do not depend on how rows are batched."""
    query_ids, (ids, indices) = queries["vec_id"].to_numpy(), np.unique(
        corpus["vec_id"].to_numpy(), return_index=True
    )
    query_vecs = _to_matrix(queries["embedding"], dim)
    corpus_vecs = _to_matrix(corpus["embedding"], dim)[indices]
    unique_vecs, group_ids = np.unique(corpus_vecs, axis=0, return_inverse=True)
    # Duplicate vectors tie on score, so only those with the smallest ids can make the top k.
    group_order = np.argsort(group_ids, kind="stable")
    candidate_idx = np.sort(
        group_order[spread(np.bincount(group_ids, minlength=len(unique_vecs)))[1] <= k]
    )
    ids = ids[candidate_idx]
    corpus_vecs = corpus_vecs[candidate_idx]

    estimates = np.where(query_ids[:, None] == ids, -np.inf, query_vecs @ corpus_vecs.T)
    tol = (
        1e-12
        * np.linalg.norm(query_vecs, axis=1)
        * np.linalg.norm(corpus_vecs, axis=1).max(initial=0)
    )
    cutoff = (
        np.partition(estimates, -k, axis=1)[:, -k] - tol
        if len(ids) > k
        else np.full(len(query_vecs), -np.inf)
    )
    query_idx, row_idx = np.nonzero(
        (estimates >= cutoff[:, None]) & (estimates > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_coords, corpus_coords in zip(query_vecs.T, corpus_vecs.T):
        scores += query_coords[query_idx] * corpus_coords[row_idx]
    top_k = np.lexsort((row_idx, -scores, query_idx))[
        spread(np.bincount(query_idx, minlength=len(query_vecs)))[1] < k
    ]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": ids[row_idx[top_k]],
        "score": scores[top_k],
    }


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` distinct matches per query. Spark applies the rank limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class _HilbertCurves:
    """Random projections and shifts that map each vector to one Hilbert key per curve.

    An extra coordinate puts all corpus vectors on a sphere of `radius`, which reduces maximum inner product search
    to nearest neighbour search.
    """

    width: int
    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, n_curves: int) -> _HilbertCurves:
        """Draw random projections with the sample's covariance, scaled so projected values have unit variance."""
        points = cls._lift(sample, radius, np.zeros(len(sample), bool))
        rng = np.random.default_rng(0)
        centred = points - points.mean(axis=0)
        projections = centred.T @ rng.normal(size=(len(sample), n_curves * _AXES))
        projections /= np.maximum((centred @ projections).std(axis=0), 1e-12)
        return cls(
            sample.shape[1],
            radius,
            points.mean(axis=0),
            projections,
            rng.uniform(-0.5, 0.5, n_curves * _AXES),
        )

    @property
    def count(self) -> int:
        return len(self.shifts) // _AXES

    @staticmethod
    def _lift(vectors: np.ndarray, radius: float, is_query: np.ndarray) -> np.ndarray:
        scaled = (
            vectors
            / np.where(is_query, np.linalg.norm(vectors, axis=1), radius)[:, None]
        )
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)).round(3)]
        )

    def keyed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            points = self._lift(
                _to_matrix(batch["embedding"], self.width), self.radius, is_query
            )
            unit_coords = 0.5 + 0.5 * np.tanh(
                0.8 * ((points - self.centre) @ self.projections + self.shifts)
            )
            cells = np.minimum(unit_coords * (1 << _BITS), (1 << _BITS) - 1).astype(
                np.int64
            )
            for curve, curve_cells in enumerate(np.split(cells, self.count, axis=1)):
                keys = hilbert_keys(curve_cells, _BITS)
                yield {
                    "curve": np.full(len(batch), curve),
                    "key": keys,
                    "is_query": is_query,
                    "vec_id": batch["vec_id"],
                }


def _curve_positions(points: DataFrame, curves: _HilbertCurves) -> DataFrame:
    """Count the corpus rows that precede each point on each curve. Queries sort before rows with the same key."""
    keyed = materialize(
        map_batches(
            points,
            curves.keyed,
            "curve int, key bigint, is_query boolean, vec_id bigint",
        )
    )
    order = ["curve", "key", desc("is_query"), "vec_id"]
    ordered = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", spark_partition_id())
    )

    def add_local_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in batches:
            is_corpus = ~batch["is_query"].to_numpy(zero_copy_only=False)
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "position": offset + np.cumsum(is_corpus) - is_corpus,
            }
            offset += int(is_corpus.sum())

    numbered = materialize(
        map_batches(
            ordered,
            add_local_positions,
            "curve int, is_query boolean, vec_id bigint, part int, position bigint",
        )
    )
    partition_sizes = sorted(
        numbered.groupBy("part").agg(count_if(~col("is_query"))).collect()
    )
    shifted_sizes = np.zeros(partition_sizes[-1][0] + 2, np.int64)
    shifted_sizes[[partition_id + 1 for partition_id, _ in partition_sizes]] = [
        size for _, size in partition_sizes
    ]
    rows_per_curve = lit(int(shifted_sizes.sum()) // curves.count).cast("bigint")
    global_position = lit(shifted_sizes.cumsum().tolist())[col("part")] + col(
        "position"
    )
    return numbered.withColumn(
        "position", global_position - col("curve") * rows_per_curve
    ).drop("part")


def _exact(probes: pa.Table, corpus: DataFrame, k: int, dim: int) -> DataFrame:
    """Run a brute-force top-k search over the full corpus for a bounded set of queries."""
    broadcast_probes = corpus.sparkSession.sparkContext.broadcast(probes)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _search_top_k(broadcast_probes.value, batch, k, dim) for batch in batches
        )

    return _merge_top_k(map_batches(corpus, search_batches, _MATCH_SCHEMA), k)


def _reach(ground_truth: DataFrame, positions: DataFrame, recall: float) -> int:
    """Return the smallest window half-width that achieves `recall`, using each true neighbour's closest curve."""
    query_positions = positions.filter("is_query").selectExpr(
        "curve", "vec_id AS query_id", "position AS origin"
    )
    pairs = positions.filter("NOT is_query").join(broadcast(ground_truth), "vec_id")
    pairs = query_positions.join(broadcast(pairs), ["curve", "query_id"]).groupBy(
        "query_id", "vec_id"
    )
    distances = [
        distance
        for _, _, distance in pairs.agg(
            F.min(F.abs(col("position") - col("origin")))
        ).collect()
    ]
    return int(np.quantile(distances or [0], recall, method="higher"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.96,
    curves: int = 8,
    sample_rows: int = 4096,
    probes: int = 256,
) -> DataFrame:
    """Return each query's approximate top `k` matches by inner product: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Rows with the query's own id are excluded. Scores are exact inner
    products in double precision, with ties broken by smaller id. With fewer than `k` candidates, all are returned.
    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite value.
    Shorter vectors are zero-padded. Rows that share an id must be identical and are deduplicated. The result is empty
    if either input is empty. Other columns are ignored.

    Projections are fitted on `sample_rows` rows, and every row is indexed. The window size is calibrated on `probes`
    sampled queries to reach the target `recall`. Unclustered vectors need wide windows.
    """
    corpus = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).dropDuplicates(["vec_id"])
    points = corpus.withColumn("is_query", lit(False)).union(
        queries.withColumn("is_query", lit(True))
    )
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    dim, radius, n_queries = points.selectExpr(
        "max(size(embedding))", f"max(if(is_query, 0, {norm}))", "count_if(is_query)"
    ).first()
    if not radius or not n_queries:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )

    id_hash = xxhash64("vec_id")
    sample = _to_matrix(
        corpus.orderBy(id_hash).limit(sample_rows).toArrow()["embedding"], dim
    )
    positions = _curve_positions(points, _HilbertCurves.fit(sample, radius, curves))
    ground_truth = materialize(
        _exact(queries.orderBy(id_hash).limit(probes).toArrow(), corpus, k, dim)
    )
    half_width = max(_reach(ground_truth, positions, recall), k + 1)

    # Expand each window to whole blocks. Duplicate vectors cause skew, so also split each block's queries by hash.
    block_size = min(max(math.ceil(half_width / 2), 64), _ROWS_PER_TILE)
    block_ids = f"sequence(greatest(position - {half_width}, 0) DIV {block_size}, (position + {half_width}) DIV {block_size})"
    lookups = positions.filter("is_query").selectExpr(
        "curve", f"explode({block_ids}) AS block", "vec_id"
    )
    splits = materialize(
        lookups.groupBy("curve", "block").agg(
            ceil(F.count("*") / _QUERIES_PER_TILE).alias("parts")
        )
    )
    lookups = lookups.join(queries, "vec_id").join(splits, ["curve", "block"])
    lookups = lookups.select(
        "curve",
        "block",
        pmod(id_hash, "parts").alias("part"),
        "vec_id",
        "embedding",
        lit(True).alias("is_query"),
    )
    blocks = positions.filter("NOT is_query").selectExpr(
        "curve", f"position DIV {block_size} AS block", "vec_id"
    )
    blocks = blocks.join(splits, ["curve", "block"]).join(corpus, "vec_id")
    blocks = blocks.selectExpr(
        "curve",
        "block",
        "explode(sequence(0, parts - 1)) AS part",
        "vec_id",
        "embedding",
        "false",
    )

    def search_tile(tile: pa.Table) -> Columns:
        return _search_top_k(
            tile.filter(tile["is_query"]),
            tile.filter(pc.invert(tile["is_query"])),
            k,
            dim,
        )

    return _merge_top_k(
        map_groups(
            lookups.union(blocks),
            ["curve", "block", "part"],
            search_tile,
            _MATCH_SCHEMA,
        ),
        k,
    )
