"""Tests for building SCD Type 2 history from change events."""

from collections import Counter
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from pastward.operators import lookups, variants
from pastward.operators.constraints import enforce_constraints, filter_rejected_events
from pastward.operators.envelopes import normalize
from pastward.operators.history import apply_changes, build_history, compute_upserts
from pastward.plans.datasets import ASSETS
from pastward.spec import Field, TableSpec
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    RAW_MESSAGE_SCHEMA,
    at,
    collect_multiset,
    make_envelope,
    expected_history,
    create_df,
    is_usable,
    numbered,
    physical_plan,
    random_events,
    version,
)

# Each case pairs events, as (op, id, owner_id, asset_info, ts_ms) in arrival order, with the expected history.
CASES = {
    "a delete leaves a gap and no row": (
        [
            ("c", 1, 7, "A", 10),
            ("d", 1, 7, None, 20),
            ("d", 1, 7, None, 25),
            ("c", 2, 7, "B", 30),
        ],
        [version(1, 7, 10, "A", 20), version(2, 7, 30, "B", None)],
    ),
    "a delete or update needs nothing open": (
        [("d", None, 7, None, 10), ("u", 2, 8, "A", 20)],
        [version(2, 8, 20, "A", None, "u")],
    ),
    "a delete needs no id": (
        [("c", 1, 7, "A", 10), ("d", None, 7, None, 20)],
        [version(1, 7, 10, "A", 20)],
    ),
    "a second create opens a version too": (
        [("c", 1, 7, "A", 10), ("c", 1, 7, "A", 20)],
        [version(1, 7, 10, "A", 20), version(1, 7, 20, "A", None)],
    ),
    "snapshot reads and bad events close nothing": (
        [
            ("r", 2, 8, "Z", 5),
            ("c", 1, 7, "A", 10),
            ("r", 1, 7, "B", 20),
            ("u", 1, 7, None, 30),
        ],
        [version(1, 7, 10, "A", None)],
    ),
    "an owner has one version open whatever the asset": (
        [("c", 1, 7, "A", 10), ("c", 2, 7, "B", 20), ("d", 1, 7, None, 30)],
        [version(1, 7, 10, "A", 20), version(2, 7, 20, "B", 30)],
    ),
    "a transfer leaves the former owner's version open": (
        [("c", 1, 7, "A", 10), ("u", 1, 8, "A", 20)],
        [version(1, 7, 10, "A", None), version(1, 8, 20, "A", None, "u")],
    ),
    "the same primary key overwrites": (
        [("c", 1, 7, "A", 10), ("u", 1, 7, "B", 10)],
        [version(1, 7, 10, "B", None, "u")],
    ),
    "a tie between assets leaves an empty version": (
        [("c", 1, 7, "A", 10), ("c", 2, 7, "B", 10)],
        [version(1, 7, 10, "A", 10), version(2, 7, 10, "B", None)],
    ),
    "a late event inverts an interval": (
        [("c", 1, 7, "A", 10), ("u", 1, 7, "B", 30), ("u", 1, 7, "C", 20)],
        [
            version(1, 7, 10, "A", 30),
            version(1, 7, 30, "B", 20, "u"),
            version(1, 7, 20, "C", None, "u"),
        ],
    ),
    "a stale duplicate revives a value": (
        [("c", 1, 7, "A", 10), ("u", 1, 7, "B", 20), ("c", 1, 7, "A", 10)],
        [version(1, 7, 10, "A", None), version(1, 7, 20, "B", 10, "u")],
    ),
    "a replayed stretch converges": (
        [("c", 1, 7, "A", 10), ("u", 1, 7, "B", 20)] * 2,
        [version(1, 7, 10, "A", 20), version(1, 7, 20, "B", None, "u")],
    ),
}


@pytest.mark.parametrize(("events", "history"), CASES.values(), ids=CASES)
def test_build_history(spark, events, history):
    assert collect_multiset(
        build_history(create_df(spark, EVENT_SCHEMA, numbered(events)), ASSETS)
    ) == Counter(history)


def test_end_to_end_from_envelopes_to_point_in_time_lookups(spark):
    start_ms, hour_ms = 1_672_531_200_000, 3_600_000
    changes = [
        ("c", "first", start_ms),
        ("u", "second", start_ms + hour_ms),
        ("d", "second", start_ms + 2 * hour_ms),
    ]
    messages_df = create_df(
        spark,
        RAW_MESSAGE_SCHEMA,
        enumerate(
            make_envelope(op, 101, 123, asset_info, ts_ms)
            for op, asset_info, ts_ms in changes
        ),
    )
    history_df = create_df(
        spark, HISTORY, build_history(normalize(messages_df, ASSETS), ASSETS).collect()
    )

    def get_assets_as_of(timestamp):
        return [
            row.asset_info
            for row in lookups.lookup(
                history_df, ASSETS, {"owner_id": 123}, timestamp
            ).collect()
        ]

    assert get_assets_as_of(datetime(2022, 12, 31, 23, 59, 59)) == []
    assert get_assets_as_of(datetime(2023, 1, 1, 0)) == ["first"]
    assert get_assets_as_of(datetime(2023, 1, 1, 1, tzinfo=UTC)) == ["second"]
    assert get_assets_as_of(
        datetime(2023, 1, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    ) == ["first"]
    assert get_assets_as_of(datetime(2023, 1, 1, 2)) == []
    assert lookups.filter_current(history_df).isEmpty()


def test_build_history_matches_applying_events_sequentially(either_spark):
    events = random_events(600, seed=1)
    assert collect_multiset(
        build_history(create_df(either_spark, EVENT_SCHEMA, events), ASSETS)
    ) == expected_history(events)


def test_applies_changes_incrementally_to_inconsistent_history(either_spark):
    events = random_events(300, seed=2)
    initial_history = [
        version(1, 17, 3, "old", None),
        version(2, 17, 4, "old", None),
        (1, 1, at(5), "old", None, False, "u"),
    ]
    history = initial_history
    for batch in (events[:1], events[1:170], events[170:]):
        history_df = create_df(either_spark, HISTORY, history)
        history = apply_changes(
            history_df, create_df(either_spark, EVENT_SCHEMA, batch), ASSETS
        ).collect()
    assert Counter(map(tuple, history)) == expected_history(events, initial_history)


def test_compute_upserts_excludes_unchanged_versions(spark):
    initial_history = [
        version(1, 7, 1, "A", 2),
        version(1, 7, 2, "B", None),
        version(2, 8, 1, "C", None),
    ]
    upserts_df = compute_upserts(
        create_df(spark, HISTORY, initial_history),
        create_df(spark, EVENT_SCHEMA, [(1, "u", 1, 7, "D", 9)]),
        ASSETS,
    )
    assert collect_multiset(upserts_df) == Counter(
        [version(1, 7, 2, "B", 9), version(1, 7, 9, "D", None, "u")]
    )


def test_event_time_history_sorts_and_deduplicates_events(either_spark):
    events = random_events(400, seed=3)
    first_deliveries = {event[1:]: event for event in reversed(events)}.values()
    sorted_events = sorted(
        filter(is_usable, first_deliveries), key=lambda event: (event[5], event[0])
    )
    history_df = variants.build_event_time_history(
        create_df(either_spark, EVENT_SCHEMA, events), ASSETS
    )
    assert collect_multiset(history_df) == expected_history(sorted_events)


def test_build_history_supports_custom_table_spec(spark):
    spec = TableSpec(
        fields=(Field("order", "string"), Field("extras", "map<string,int>")),
        key=("order",),
    )
    schema = (
        "seq bigint, op string, `order` string, extras map<string,int>, ts_ms bigint"
    )
    history_df = build_history(
        create_df(
            spark, schema, [(1, "c", "x", [("a", 1)], 10), (2, "d", "x", None, 20)]
        ),
        spec,
    )
    assert [tuple(row) for row in history_df.collect()] == [
        ("x", at(10), {"a": 1}, at(20), False, "c")
    ]


def test_rejected_events_report_first_violated_constraint(spark):
    events = [
        ("c", 1, 7, "😀" * 255, 1),
        ("d", None, 7, "x" * 300, 1),
        ("C", None, 7, None, 1),
        ("c", None, 7, None, 1),
        ("u", 1, 7, None, 1),
        ("u", 1, 7, "x" * 255 + " ", 1),
        ("d", 1, None, None, 1),
        ("d", 1, 7, None, 2**62),
    ]
    reasons = [
        "skipped_op",
        "null_id",
        "null_asset_info",
        "asset_info_too_long",
        "null_owner_id",
        "bad_ts_ms",
    ]
    rejected_df = filter_rejected_events(
        create_df(spark, EVENT_SCHEMA, numbered(events)), ASSETS
    )
    assert collect_multiset(rejected_df, "seq", "reason") == Counter(
        enumerate(reasons, 3)
    )


def test_enforce_constraints_raises_on_violation(spark):
    with pytest.raises(SparkRuntimeException, match="op_type_too_long"):
        enforce_constraints(
            create_df(spark, HISTORY, [version(1, 7, 1, "A", None, "cu")]), ASSETS
        ).collect()


def test_build_history_shuffles_once_without_hot_keys(spark):
    assert (
        physical_plan(
            build_history(
                create_df(spark, EVENT_SCHEMA, random_events(50, seed=4)), ASSETS
            )
        ).count("Exchange")
        == 1
    )


def test_invalid_table_spec_raises():
    with pytest.raises(ValueError, match="not among the fields"):
        ASSETS.keyed_by("holder")
    with pytest.raises(ValueError, match="delete cannot open"):
        ASSETS.opened_by("c", "d")
