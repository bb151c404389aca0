"""Streaming totals match a full recomputation from the changes received so far."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from pastward.spec import Field, TableSpec
from pastward.streaming.totals import start_totals
from tests.support import numbered

ACCOUNTS = TableSpec(
    fields=(Field("id", "bigint"), Field("tier"), Field("points", "bigint")),
    key=("id",),
)
CHANGE_SCHEMA = (
    "seq bigint, op string, id bigint, tier string, points bigint, ts_ms bigint"
)
COLUMNS = ("tier", "members", "total", "highest")


def expected_totals(events):
    latest_by_id = {
        event[2]: event for event in sorted(events, key=lambda event: event[5])
    }
    points_by_tier = defaultdict(list)
    for _, op, _, tier, points, _ in latest_by_id.values():
        if op != "d":
            points_by_tier[tier].append(points)
    non_null_points = {
        tier: [points for points in values if points is not None]
        for tier, values in points_by_tier.items()
    }
    return Counter(
        (tier, len(points_by_tier[tier]), sum(values), max(values, default=None))
        for tier, values in non_null_points.items()
    )


@pytest.fixture
def totals(box):
    source = box.feed("source", CHANGE_SCHEMA)
    run = box.job(
        start_totals,
        "state",
        "target",
        source=source,
        spec=ACCOUNTS,
        group_by=["tier"],
        amount="points",
    )

    def process_batch(events):
        box.deliver(source, events)
        run()
        return box.rows("target", *COLUMNS)

    return process_batch


def test_retracted_max_is_recomputed_and_stale_event_does_not_restore_deleted_key(
    totals,
):
    first_batch = numbered(
        [("c", 1, "gold", 90, 10), ("c", 2, "gold", 40, 10), ("c", 3, "tin", 5, 10)]
    )
    first_batch.append((4, "d", 4, None, None, 30))
    assert totals(first_batch) == Counter([("gold", 2, 130, 90), ("tin", 1, 5, 5)])
    second_batch = numbered(
        [("u", 1, None, None, 20), ("d", 3, None, None, 20), ("u", 4, "tin", 7, 29)], 5
    )
    assert totals(second_batch) == Counter([("gold", 1, 40, 40), (None, 1, 0, None)])


def test_totals_stay_consistent_after_crash_between_commits(
    box, totals, fail_next_commit
):
    choice = random.Random(4).choice
    tiers = ["a", "A", "b", "", None]
    points = [None, -3, 0, 5, 5, 8, 20]
    timestamps = [ts_ms - choice([0, 0, 50]) for ts_ms in range(120)]
    events = numbered(
        (choice("cuuud"), choice(range(15)), choice(tiers), choice(points), ts_ms)
        for ts_ms in timestamps
    )
    assert totals(events[:40]) == expected_totals(events[:40])
    fail_next_commit(box.table("target").path)
    with pytest.raises(StreamingQueryException, match="InjectedFailure"):
        totals(events[40:80])
    assert box.rows("target", *COLUMNS) == expected_totals(events[:40])
    assert totals(events[80:]) == expected_totals(events)
