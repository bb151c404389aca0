import random
import re
from collections import Counter, defaultdict

import pytest

from pastward.llm import collocations, hash_filter
from pastward.llm.collocations import (
    count_phrases,
    score_collocations,
    top_collocations,
)
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS
from tests.support import collect_multiset, create_df, physical_plan

INTERNAL_COLUMNS = "run word place seed phrase size starts hash a l r n".split()


def documents(spark, rows):
    df = create_df(spark, "lang string, text string", rows)
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in {*CLASHING_COLUMNS, *INTERNAL_COLUMNS}),
    ).repartition(3)


def corpus(seed):
    rng = random.Random(seed)
    parts = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "東京",
        "x\x00y",
        "new York",
        "as soon as possible now",
        "ha ha ha",
        "a\xa0b",
    ]
    all_separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\v",
        " ! ",
        "?;:",
        "\r\f",
    ]

    def random_text(count, separators):
        sampled_parts = (
            rng.choice(parts) if rng.random() < 0.9 else f"rare{rng.randrange(500)}"
            for _ in range(count)
        )
        return "".join(part + rng.choice(separators) for part in sampled_parts)

    rows = [
        (
            rng.choice(["en", "de", None, "und"]),
            random_text(rng.randrange(40), all_separators),
        )
        for _ in range(200)
    ]
    return [
        *rows,
        *rows[:20],
        ("en", random_text(3000, " ")),
        ("", "la " * 500),
        *(("odd", text) for text in EDGE_CASE_TEXTS),
    ]


def brute_force_collocations(rows, min_count, max_words, absorbed_percent, top_k):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            phrases = (
                words[i : i + size]
                for size in range(1, max_words + 1)
                for i in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(phrases)
    expected = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        absorbed = {
            subphrase
            for phrase, count in candidates.items()
            for size in range(2, len(phrase))
            for subphrase in (
                phrase[i : i + size] for i in range(len(phrase) - size + 1)
            )
            if 100 * count >= absorbed_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - absorbed:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, left, right = min(
                (1000 * counts[phrase] * n_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], left, right, n_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return Counter(expected)


@pytest.mark.parametrize(
    ("min_count", "max_words", "percent", "top"), [(4, 5, 100, 10**6), (1, 3, 80, 300)]
)
def test_collocations_match_brute_force(
    either_spark, min_count, max_words, percent, top
):
    rows = corpus(min_count)
    settings = {
        "min_count": min_count,
        "max_words": max_words,
        "absorbed_percent": percent,
    }
    actual = top_collocations(
        score_collocations(documents(either_spark, rows), **settings), top
    )
    assert collect_multiset(actual) == brute_force_collocations(
        rows, min_count, max_words, percent, top
    )


def test_phrase_counts_use_one_rollup_and_are_unaffected_by_saturated_filter(
    spark, monkeypatch
):
    input_df = documents(spark, corpus(0))
    counts = count_phrases(input_df, min_count=5, max_words=5)
    plan = physical_plan(counts)
    assert (plan.count("Expand"), plan.count("Generate"), plan.count("Window ")) == (
        1,
        1,
        1,
    )
    monkeypatch.setattr(hash_filter, "_MOST_BITS", 1)
    assert collect_multiset(
        count_phrases(input_df, min_count=5, max_words=5)
    ) == collect_multiset(counts)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    n_words = 10**14 + 7
    phrase_count = 10**11 + 3
    left = 3 * 10**12 + 1
    right = 7 * 10**11 + 9
    rows = [
        ("en", "", 0, n_words),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, phrase_count),
    ]
    counts = create_df(
        spark, "lang string, phrase string, size int, count bigint", rows
    )
    assert collocations._score_weakest_splits(
        counts.filter("size = 2"), counts
    ).first().score == 1000 * phrase_count * n_words // (left * right)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert (
        top_collocations(
            score_collocations(documents(spark, rows), min_count=1), 10
        ).collect()
        == []
    )
