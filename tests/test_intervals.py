"""Tests that interval joins match a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from pastward.operators.intervals import (
    Intervals,
    join_best_covering,
    join_calendar,
    join_covering,
    join_overlapping,
)
from tests.support import at, collect_multiset, create_df, count_shuffled_rows

KEYS = [17, 17, 17, 1, 2, 3, 4, None]
FACT_SCHEMA = "fact int, key int, asked timestamp_ntz"


def random_spans(count, seed):
    """Generate (span_id, key, start, end) rows with a mix of short, long, open, empty and inverted intervals."""
    rng = random.Random(seed)
    starts = [rng.randrange(600) for _ in range(count)]
    lengths = [rng.choice([-3, 0, 1, 1, 2, 5, 9, rng.randrange(400)]) for _ in starts]
    ends = [
        None if rng.random() < 0.02 else start + length
        for start, length in zip(starts, lengths)
    ]
    return [
        (span_id, rng.choice(KEYS), at(start), at(end))
        for span_id, (start, end) in enumerate(zip(starts, ends))
    ]


def create_intervals(spark, spans, name="span"):
    df = create_df(
        spark,
        f"{name} int, key int, {name}_start timestamp_ntz, {name}_end timestamp_ntz",
        spans,
    )
    return Intervals(df, f"{name}_start", f"{name}_end")


def find_covering_spans(spans, key, timestamp):
    if None in (key, timestamp):
        return []
    return [
        span
        for span in spans
        if span[1] == key
        and span[2] <= timestamp
        and (span[3] is None or timestamp < span[3])
    ]


def intersect_spans(left, right):
    start = max(left[2], right[2])
    end = min(filter(None, (left[3], right[3])), default=None)
    return (start, end) if end is None or start < end else None


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(2)
    rows = [
        (fact_id, rng.choice(KEYS + [99]), at(rng.choice([None, *range(-5, 650)])))
        for fact_id in range(900)
    ]
    return rows + rows[:1] * 300


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_covering(either_spark, facts, how):
    spans = random_spans(300, seed=1)
    unmatched = [None] if how == "left" else []
    expected = Counter(
        (fact_id, span_id)
        for fact_id, key, timestamp in facts
        for span_id in [span[0] for span in find_covering_spans(spans, key, timestamp)]
        or unmatched
    )
    joined_df = join_covering(
        create_df(either_spark, FACT_SCHEMA, facts),
        "asked",
        create_intervals(either_spark, spans),
        ["key"],
        how,
    )
    assert collect_multiset(joined_df, "fact", "span") == expected


def test_join_best_covering(either_spark, facts):
    spans = random_spans(300, seed=3)
    expected = Counter(
        (
            fact_id,
            max(
                (
                    (span[2], span[0])
                    for span in find_covering_spans(spans, key, timestamp)
                ),
                default=(None, None),
            )[1],
        )
        for fact_id, key, timestamp in facts
    )
    joined_df = join_best_covering(
        create_df(either_spark, FACT_SCHEMA, facts),
        "asked",
        create_intervals(either_spark, spans),
        ["key"],
        ["span_start", "span"],
    )
    assert collect_multiset(joined_df, "fact", "span") == expected


def test_join_best_covering_when_start_is_not_the_first_sort_key(spark, facts):
    spans = random_spans(300, seed=3)
    expected = Counter(
        (
            fact_id,
            max(
                (span[0] for span in find_covering_spans(spans, key, timestamp)),
                default=None,
            ),
        )
        for fact_id, key, timestamp in facts
    )
    joined_df = join_best_covering(
        create_df(spark, FACT_SCHEMA, facts),
        "asked",
        create_intervals(spark, spans),
        ["key"],
        ["span"],
    )
    assert collect_multiset(joined_df, "fact", "span") == expected


def test_join_best_covering_shuffles_non_overlapping_intervals_once(spark):
    intervals = create_intervals(
        spark,
        [(n, n % 10, at(n), at(n + 10)) for n in range(5000)] + [(-1, 10, at(0), None)],
    )
    facts_df = create_df(
        spark,
        FACT_SCHEMA,
        [(n, n % 10, at(n + 5)) for n in range(500)] + [(-1, 10, at(9))],
    )
    actual = Counter()

    def run_join():
        actual.update(
            collect_multiset(
                join_best_covering(
                    facts_df, "asked", intervals, ["key"], ["span_start", "span"]
                ),
                "fact",
                "span",
            )
        )

    assert count_shuffled_rows(spark, run_join) < 6000
    assert actual == Counter((n, n) for n in range(-1, 500))


def test_join_overlapping(either_spark):
    left = random_spans(200, seed=4)
    right = random_spans(200, seed=5)
    same_key_pairs = [
        (a, b) for a in left for b in right if a[1] is not None and a[1] == b[1]
    ]
    expected = Counter(
        (a[0], b[0], *intersect_spans(a, b))
        for a, b in same_key_pairs
        if intersect_spans(a, b)
    )
    joined_df = join_overlapping(
        create_intervals(either_spark, left, "a"),
        create_intervals(either_spark, right, "b"),
        ["key"],
    )
    assert collect_multiset(joined_df, "a", "b", "from_ts", "to_ts") == expected


@pytest.mark.parametrize("period_count", [0, 1, 600])
def test_join_calendar(spark, period_count):
    spans = random_spans(100, seed=6)
    periods = [
        period for period in random_spans(period_count, seed=8) if period[3] is not None
    ]
    calendar = create_intervals(spark, periods, "period")
    joined_df = join_calendar(
        create_intervals(spark, spans),
        Intervals(calendar.rows.drop("key"), calendar.start, calendar.end),
    )
    assert collect_multiset(joined_df, "span", "period") == Counter(
        (s[0], p[0]) for s in spans for p in periods if intersect_spans(s, p)
    )
