import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pastward.llm import toxicity
from pastward.llm.segments import maximal_segments
from pastward.llm.toxicity import train_toxicity_model, remove_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
    create_documents_with_ids,
)

# Made-up insults.
INSULTS = ("grobble", "snarf", "blagh", "fribbet")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def _brute_force_segments(scores, lo, hi):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(lo, hi)
        for b in range(a + 1, hi + 1)
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *_brute_force_segments(scores, lo, start),
            (start, end, score),
            *_brute_force_segments(scores, end, hi),
        ]
        if score > 0
        else []
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(deadline=None, max_examples=400)
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == _brute_force_segments(
        scores, 0, len(scores)
    )


def _text(seed, is_toxic):
    rng = random.Random(seed)
    tokens = generate_text(seed, 120).split()
    for _ in range(3 * is_toxic):
        tokens[rng.randrange(len(tokens))] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    # Sixty near-duplicates of one toxic text must not bias the model against its non-toxic words.
    texts = [
        *(_text(i, i % 5 == 0) for i in range(300)),
        *(f"{_text(0, True)} harmless copy {i}" for i in range(60)),
        None,
        "",
    ]
    labels = [
        *((i, int(i % 5 == 0 or 300 <= i < 360)) for i in range(362)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        create_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    texts = [*(_text(1000 + i, i % 2) for i in range(100)), "harmless copy " * 20]
    actual = collect_by_id(score_toxicity(create_documents(spark, texts), model))
    assert [actual[i].score >= 0.5 for i in range(101)] == [
        i % 2 == 1 for i in range(101)
    ]


def test_learns_repeated_word_only_from_multiple_documents(spark):
    # One more made-up insult.
    texts = [_text(i, i % 5 == 0) for i in range(300)]
    for i in (0, 5, 10):
        texts[i] += " zlorp" * 4
    texts[15] += " tractor" * 200
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(300)], LABEL_SCHEMA
    )
    model = train_toxicity_model(create_documents(spark, texts), labels_df)
    unseen_df = create_documents(
        spark, [generate_text(1000, 50) + word * 4 for word in (" zlorp", " tractor")]
    )
    actual = collect_by_id(score_toxicity(unseen_df, model))
    assert [actual[i].score >= 0.5 for i in range(2)] == [True, False]


def test_sampling_keeps_examples_with_shared_footer(spark):
    texts = [f"{generate_text(i, 100)} {generate_text(1000, 200)}" for i in range(60)]
    labels_df = spark.createDataFrame([(i, 0) for i in range(62)], LABEL_SCHEMA)
    assert (
        toxicity._sample_examples(
            create_documents(spark, [*texts, "a b", "a b"]), labels_df, 100
        ).count()
        == 61
    )


def test_log_odds_and_extreme_value_fit_match_hand_computed_values(spark):
    log_odds = toxicity._toxic_log_odds(
        np.array([[1, 40], [90, 12], [0, 4]]), np.array([9000, 1000]), 100, 1.0
    )
    assert log_odds == pytest.approx([np.log((40.1 / 1010) / (1.9 / 9090)), 0, 0])
    rows = [(False, 900, [0.5] + [3.0] * 89), (True, 50, [30.0])]
    scores_df = spark.createDataFrame(
        rows, "toxic boolean, words bigint, scores array<double>"
    )
    fitted = toxicity._fit_extreme_value_distribution(
        toxicity.ToxicityModel(None), scores_df
    )
    assert (fitted.decay, fitted.rate) == pytest.approx(
        (100 / 189, 90 * np.exp(100 / 189) / 1000)
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    insult = " ".join(INSULTS)
    row = score_toxicity(
        create_documents(
            spark,
            [
                f"{generate_text(1, 30_000)} {insult} {generate_text(2, 30_000)} {insult.upper()}!"
            ],
        ),
        model,
    ).first()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (30_000, 30_004),
        (60_004, 60_008),
    ]
    assert row.score > 0.5


def test_remove_toxic_preserves_edge_cases_duplicates_and_columns(spark, model):
    docs_df = create_documents_with_ids(
        spark,
        [
            *((None, text) for text in EDGE_CASE_TEXTS),
            (1, "fine"),
            (1, "fine"),
            (2, " ".join(INSULTS)),
        ],
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.text for row in filtered_df.collect()] == [
        *EDGE_CASE_TEXTS,
        "fine",
        "fine",
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    model = train_toxicity_model(
        create_documents(spark, ["a b", "c d"]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert score_toxicity(create_documents(spark, ["a b"]), model).first().score < 0.5
    assert score_toxicity(create_documents(spark, []), model).collect() == []
