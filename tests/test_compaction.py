"""Test that history merges and compaction shuffle each row only once."""

from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest

from pastward.operators.grouping import build_key_filter
from pastward.operators.history import compute_upserts
from pastward.operators.skew import HOT_KEY_ROWS
from pastward.plans.datasets import ASSETS
from pastward.sources.tables import Table
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    collect_multiset,
    expected_history,
    create_df,
    count_shuffled_rows,
    setting,
)


@pytest.mark.parametrize(
    ("hot_key_rows", "buckets"), [(100_000, None), (1000, None), (1000, 4)]
)
def test_compaction_shuffles_each_row_once_and_preserves_data(
    spark, tmp_path, hot_key_rows, buckets
):
    table = Table(spark, str(tmp_path), ("item", "owner"), ("owner",), buckets=buckets)
    for commit in range(3):
        items = range(1000 * commit, 1000 * commit + 2000)
        rows = [
            (item, 17 if item % 2 else item % 50, commit, item % 9 == commit)
            for item in items
        ]
        rows += [(None, 17, commit, False), (1, None, commit, False)]
        table.write(
            create_df(spark, "item int, owner int, value int, _deleted boolean", rows)
        )
    expected = collect_multiset(table.read())
    with setting(spark, HOT_KEY_ROWS, hot_key_rows):
        assert count_shuffled_rows(spark, table.compact) < 7000
    assert (table.layer_count(), collect_multiset(table.read())) == (1, expected)
    owner_df = table.read(
        narrow=build_key_filter(create_df(spark, "owner int", [(17,)]))
    )
    assert collect_multiset(owner_df) == Counter(
        row for row in expected.elements() if row[1] == 17
    )


def test_merge_with_hot_key_does_not_reshuffle_other_keys(spark):
    events = [
        (n, "u", n % 3, 17 if n % 5 == 0 else 100 + n % 101, f"item {n}", n // 7)
        for n in range(8000)
    ]
    history_df = create_df(spark, HISTORY, [])
    events_df = create_df(spark, EVENT_SCHEMA, events)
    merged = Counter()
    with setting(spark, HOT_KEY_ROWS, 1000):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: merged.update(
                collect_multiset(compute_upserts(history_df, events_df, ASSETS))
            ),
        )
    assert shuffled_rows < 1.5 * len(events)
    events_by_owner = groupby(sorted(events, key=itemgetter(3)), itemgetter(3))
    assert merged == sum(
        (expected_history(list(owner_events)) for _, owner_events in events_by_owner),
        Counter(),
    )
