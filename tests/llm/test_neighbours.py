from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from pastward.llm.hilbert import hilbert_keys
from pastward.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _search(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS curve", "3 AS is_query"
    )
    neighbours = defaultdict(list)
    for row in sorted(
        nearest_neighbours(
            vectors, vectors.filter("vec_id % 20 = 0"), **options
        ).collect()
    ):
        assert row.rank == len(neighbours[row.query_id]) + 1
        neighbours[row.query_id].append((row.vec_id, row.score))
    return neighbours


@pytest.mark.parametrize("kind", ["clusters", "noise", "lengths", "copies"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 16))
    if kind == "clusters":
        vectors = 0.2 * vectors + rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    elif kind == "lengths":
        vectors *= rng.lognormal(0, 0.5, (4000, 1))
    elif kind == "copies":
        vectors[rng.random(4000) < 1 / 3] = 1.5 * vectors[0]
    neighbours = _search(spark, list(enumerate(vectors.tolist())), probes=64)
    hits = 0
    assert sorted(neighbours) == list(range(0, 4000, 20))
    for query_id, matches in neighbours.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ids = [vec_id for vec_id, _ in matches]
        assert (
            len(ids) == 20
            and query_id not in ids
            and matches == sorted(matches, key=lambda m: (-m[1], m[0]))
        )
        assert [score for _, score in matches] == pytest.approx(scores[ids], rel=1e-12)
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    assert hits >= 0.9 * 20 * len(neighbours)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_rows = [
        (20, None),
        (40, [0.0, 0.0]),
        (60, [1.0, None]),
        (80, [float("nan"), 1.0]),
        (5, [float("-inf"), 1.0]),
        (6, []),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0]),
        (1, [0.0, 2.0]),
        (1, [0.0, 2.0]),
        (2, [-1.0, 0.0]),
        *invalid_rows,
    ]
    assert _search(spark, rows) == {0: [(1, 2.0), (3, 2.0), (2, -1.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_neighbours_without_queries_or_candidates(spark, rows):
    assert _search(spark, rows) == {}
