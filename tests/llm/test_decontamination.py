import random

import pytest
from pyspark.sql.functions import udf

from pastward.llm import decontamination, hash_filter
from pastward.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
    create_documents_with_ids,
    words,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 25)),
    (10, generate_text(1, 14)),
    (2, "Short item here, now"),
    (3, "two words"),
    (4, "ONE"),
    (5, None),
    (6, "?!"),
    (7, "a b a b a b a b a b a b"),
    (None, "nameless item"),
]


def _create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def _brute_force_overlap(text, containment):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item_words = words(item)
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, bool(item_words)))
        ):
            offsets = range(max(len(window) - 2, 1))
            for start in (
                pos
                for pos in range(len(doc_words) - len(window) + 1)
                if not set(doc_words[pos : pos + len(window)]).isdisjoint(window)
            ):
                doc_window = doc_words[start : start + len(window)]
                if sum(
                    doc_window[i : i + 3] == window[i : i + 3] for i in offsets
                ) >= containment * len(offsets):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return len(doc_words), hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    ("containment", "huge"), [(1.0, False), (1.0, True), (0.6, False)]
)
def test_contamination_matches_brute_force(
    spark, slicing_spark, monkeypatch, containment, huge
):
    if huge:
        # Simulate a benchmark large enough to saturate the hash filters and require a salted shuffle join.
        spark = slicing_spark
        monkeypatch.setattr(hash_filter, "_MOST_BITS", 1)
        monkeypatch.setattr(decontamination, "_MOST_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    item_words = generate_text(1, 25).split()
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(99, 3000),
        "ends with two",
        "words begin it",
        "b a b a b a b a b a b a b a",
        "a nameless item",
    ]
    for _ in range(60):
        excerpt = item_words[rng.randrange(12) : rng.randrange(12, 26)]
        excerpt = [word if rng.random() > 0.05 else "other" for word in excerpt]
        texts.append(
            rng.choice(["", "x ", "short ITEM-here now "])
            + ", ".join(excerpt)
            + rng.choice(["", " one one", " y"])
        )
    actual = find_contamination(
        create_documents(spark, texts),
        _create_benchmark_df(spark),
        min_containment=containment,
    )
    for doc_id, row in collect_by_id(actual).items():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert (row.n_words, set(hit_positions), row["items"]) == _brute_force_overlap(
            texts[doc_id], containment
        )
        assert row.n_hit == len(hit_positions) == len(set(hit_positions))


def test_removes_only_contaminated_rows(spark):
    long_text = generate_text(99, 60_000, ("zu", "xa"))
    rows = [
        (1, "two words"),
        (1, "two words"),
        (2, "fine"),
        (2, "fine"),
        (None, "one"),
        (None, "fine"),
        (3, None),
        (4, f"{long_text} one"),
    ]
    documents = create_documents_with_ids(spark, rows)
    clean_df = remove_contaminated(documents, _create_benchmark_df(spark))
    assert clean_df.columns == documents.columns
    assert sorted((row.doc_id or 0, row.text) for row in clean_df.collect()) == [
        (0, "fine"),
        (2, "fine"),
        (2, "fine"),
        (3, None),
    ]


def test_scans_documents_twice_regardless_of_benchmark_size(spark):
    reads = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda text: reads.add(1) or text).asNondeterministic()
    items = [
        (item_id, " ".join(f"{'w' * 100}{item_id}x{i}" for i in range(12)))
        for item_id in range(4000)
    ]
    documents = create_documents(spark, [f"before {items[77][1]}"]).withColumn(
        "text", count_reads("text")
    )
    (row,) = find_contamination(documents, _create_benchmark_df(spark, items)).collect()
    assert (row.n_hit, row["items"], reads.value) == (12, ["77"], 2)


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents(spark, []), _create_benchmark_df(spark)
        ).collect()
        == []
    )
    row = find_contamination(
        create_documents(spark, ["two words"]), _create_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
