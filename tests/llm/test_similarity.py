import random
from fractions import Fraction
from itertools import combinations

import pytest

from pastward.llm.similarity import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
    spaced_words,
    create_documents_with_ids,
)


def _shingles(text, width):
    tokens = spaced_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def _brute_force_similarity(texts, width, threshold):
    shingle_sets, component_ids = [_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    exact_threshold = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(component_ids, 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= exact_threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return shingle_sets, edges, component_ids


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicates above and below the threshold, edit chains, shared passages and edge cases."""
    rng = random.Random(1)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        generate_text(99, 59_000),
    ]
    for cluster in range(12):
        base = generate_text(cluster, rng.choice([12, 60, 150])).split()
        for member in range(rng.choice([2, 6, 30])):
            variant = base[: max(len(base) - rng.choice([0, 0, 1, 5]), 4)]
            for _ in range(rng.randint(0, 3)):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(4)}"
            corpus.append(" ".join(variant))
            base = variant if cluster % 3 == 0 and member % 2 else base
    corpus += [
        f"{generate_text(50, 80)} {generate_text(100 + i, i)}" for i in range(25)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(3, 14))) for _ in range(60)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, 0.9, 300), (5, 0.8, 1 << 19)]
)
def test_classes_match_brute_force(spark, texts, width, threshold, block):
    shingle_sets, _, component_ids = _brute_force_similarity(texts, width, threshold)
    actual = collect_by_id(
        JaccardJoin(width, threshold, block).classes(create_documents(spark, texts))
    )
    assert {i: (row.n_shingles, row.component_id) for i, row in actual.items()} == dict(
        enumerate(zip(map(len, shingle_sets), component_ids))
    )


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark, texts):
    shingle_sets, edges, _ = _brute_force_similarity(texts, 2, 0.7)
    members_df, pairs_df = JaccardJoin(2, 0.7, 400).pairs(
        create_documents(spark, texts)
    )
    representatives = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    assert {
        i: row.representative for i, row in collect_by_id(members_df).items()
    } == dict(enumerate(representatives))
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b) for a, b in edges if (representatives[a], representatives[b]) == (a, b)
    ]


def test_keeps_one_document_per_class_and_preserves_columns(spark):
    boundary_rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h i j"),
        (3, "a b c d e f g h x y"),
    ]
    rows = [
        *boundary_rows,
        (1, boundary_rows[0][1]),
        (2, boundary_rows[1][1]),
        (None, boundary_rows[0][1]),
        (None, "a text of its own"),
        (None, "a text of its own"),
        (4, None),
        (5, None),
    ]
    docs_df = create_documents_with_ids(spark, rows)
    deduplicated_df = JaccardJoin(1, 0.9).keep_one(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (0, "a text of its own"),
        boundary_rows[0],
        boundary_rows[2],
        (4, None),
        (5, None),
    ]
    assert (
        sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect())
        == expected
    )


def test_duplicate_id_with_different_text_does_not_drop_matches(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, generate_text(2, 2000)),
        (2, f"{text} more"),
        (3, generate_text(3, 200)),
        (4, generate_text(3, 200)),
    ]
    actual = collect_by_id(
        JaccardJoin().classes(create_documents_with_ids(spark, rows))
    )
    assert {i: row.component_id for i, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
    }


def test_salting_skewed_exact_and_near_duplicates_preserves_classes(slicing_spark):
    texts = (
        [generate_text(1, 60)] * 150
        + [f"{generate_text(2, 60)} end{i}" for i in range(150)]
        + [generate_text(i, 60) for i in range(3, 40)]
    )
    actual = collect_by_id(
        JaccardJoin().classes(create_documents(slicing_spark, texts))
    )
    assert [
        actual[i].component_id for i in range(len(texts))
    ] == _brute_force_similarity(texts, 5, 0.8)[2]


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin().classes(create_documents(spark, [])).collect() == []
