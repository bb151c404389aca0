"""Tests for reports, audits and rewrites against hand-computed results."""

from collections import Counter
from datetime import date, timedelta

from pastward.operators import (
    activity,
    audits,
    dumps,
    lineage,
    reports,
    rewrites,
    source_rows,
)
from pastward.plans.datasets import ASSETS
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    at,
    collect_multiset,
    create_df,
    numbered,
    version,
)

DAY_MS = 86_400_000
SOURCE_SCHEMA = "id bigint, owner_id bigint, asset_info string"
PERIOD_SCHEMA = "period_id bigint, period_start timestamp_ntz, period_end timestamp_ntz"

# Owner 7 has versions A and B, a gap, then C. Owner 8 has one closed version of A, and owner 9 starts later.
VALID_HISTORY = [
    version(1, 7, 10, "A", 20),
    version(1, 7, 20, "B", 30, "u"),
    version(2, 7, 40, "C", None),
    version(3, 8, 15, "A", 25),
    version(4, 9, 35, "A", None),
]


def day(epoch_days):
    return date(1970, 1, 1) + timedelta(days=epoch_days)


def test_timeline_numbers_versions_per_owner(either_spark):
    timeline = reports.build_version_timeline(
        create_df(either_spark, HISTORY, VALID_HISTORY), ASSETS
    )
    assert collect_multiset(
        timeline,
        "owner_id",
        "version_no",
        "asset_info",
        "previous_asset_info",
        "duration_ms",
    ) == Counter(
        [
            (7, 1, "A", None, 10),
            (7, 2, "B", "A", 10),
            (7, 3, "C", "B", None),
            (8, 1, "A", None, 10),
            (9, 1, "A", None, None),
        ]
    )


def test_snapshot_diff_reports_added_removed_and_changed_owners(spark):
    history = create_df(
        spark, HISTORY, [*VALID_HISTORY, version(5, 6, 0, "same", None)]
    )
    diff = reports.diff_snapshots(history, ASSETS, at(15), at(40))
    assert collect_multiset(
        diff, "owner_id", "change", "old_asset_info", "new_asset_info"
    ) == Counter(
        [(7, "changed", "A", "C"), (8, "removed", "A", None), (9, "added", None, "A")]
    )


def test_monthly_totals_deduplicate_facts(spark):
    facts = [
        (7, at(10), 5),
        (7, at(10), 5),
        (8, at(24), -2),
        (8, at(25), None),
        (7, at(31 * DAY_MS), 1),
        (7, None, 9),
    ]
    facts = create_df(
        spark, "owner_id bigint, paid timestamp_ntz, amount bigint", facts
    )
    totals = reports.aggregate_monthly_totals(
        facts, "paid", "amount", create_df(spark, HISTORY, VALID_HISTORY), ASSETS
    )
    assert collect_multiset(
        totals, "asset_info", "facts", "holders", "amount"
    ) == Counter([("A", 2, 2, 3), (None, 1, 1, 0), ("C", 1, 1, 1)])


def test_period_snapshots_use_period_start_and_holdings_use_overlap(spark):
    history = create_df(spark, HISTORY, VALID_HISTORY)
    periods = create_df(
        spark,
        PERIOD_SCHEMA,
        [(1, at(15), at(25)), (2, at(30), at(50)), (3, at(0), at(10))],
    )
    snapshots = reports.period_snapshots(history, ASSETS, periods)
    assert collect_multiset(
        snapshots, "period_id", "owner_id", "held_throughout"
    ) == Counter([(1, 7, False), (1, 8, True)])
    assert collect_multiset(
        reports.aggregate_period_holdings(history, ASSETS, periods)
    ) == Counter(
        [(1, "A", 2, 2, 15), (1, "B", 1, 1, 5), (2, "A", 1, 1, 15), (2, "C", 1, 1, 10)]
    )


def test_daily_counts_are_taken_at_midnight(spark):
    history = [
        version(1, 7, DAY_MS, "A", 3 * DAY_MS),
        version(2, 7, DAY_MS + 1, "B", None),
        version(3, 8, 5, "C", 9),
    ]
    counts = reports.daily_holder_counts(
        create_df(spark, HISTORY, history), ASSETS, day(0), day(3)
    )
    assert collect_multiset(counts) == Counter(
        [
            (day(0), 0, 0, 1, 1),
            (day(1), 1, 1, 2, 0),
            (day(2), 1, 2, 0, 0),
            (day(3), 1, 1, 0, 1),
        ]
    )


def test_audit_reports_all_integrity_violations(either_spark):
    invalid_history = [
        version(1, 1, 20, "inverted", 10),
        version(2, 2, 10, "empty", 10),
        (3, 3, at(10), "closed but current", at(20), True, "c"),
        version(4, 4, 10, "open", None),
        version(5, 4, 20, "open too", None),
    ]
    violations = audits.find_integrity_violations(
        create_df(either_spark, HISTORY, invalid_history), ASSETS
    )
    open_version_violations = [
        (source_id, rule)
        for source_id in (4, 5)
        for rule in ("multiple_current", "overlap")
    ]
    assert collect_multiset(violations, "source_id", "violation") == Counter(
        [
            (1, "inverted"),
            (2, "zero_length"),
            (3, "flag_mismatch"),
            *open_version_violations,
        ]
    )
    assert (
        audits.find_integrity_violations(
            create_df(either_spark, HISTORY, VALID_HISTORY), ASSETS
        ).collect()
        == []
    )


def test_validity_gaps_include_only_uncovered_intervals(either_spark):
    nested_versions = [
        version(5, 6, 0, "long", 50),
        version(6, 6, 10, "short", 20),
        version(7, 6, 50, "next", None),
    ]
    assert collect_multiset(
        audits.find_validity_gaps(
            create_df(either_spark, HISTORY, VALID_HISTORY + nested_versions), ASSETS
        )
    ) == Counter([(7, at(30), at(40)), (8, at(25), None)])


def test_reconciles_current_rows_with_source(spark):
    history = create_df(
        spark,
        HISTORY,
        [version(source_id, source_id, 10, "A", None) for source_id in (1, 2, 3, 4)],
    )
    source = create_df(spark, SOURCE_SCHEMA, [(1, 1, "A"), (2, 2, "a"), (3, 9, "B")])
    mismatch_labels = {"id": "gone", "owner_id": "moved", "asset_info": "stale"}
    assert collect_multiset(
        audits.find_source_mismatches(history, source, ASSETS, mismatch_labels)
    ) == Counter(
        [(2, 2, "stale"), (3, 3, "moved"), (4, 4, "gone"), (9, 3, "no_current_version")]
    )


def test_repair_removes_overlaps_and_preserves_gaps(either_spark):
    invalid_history = [
        version(1, 7, 10, "A", None),
        version(1, 7, 20, "B", 25),
        version(1, 7, 30, "C", 5),
    ]
    assert collect_multiset(
        rewrites.repair(create_df(either_spark, HISTORY, invalid_history), ASSETS)
    ) == Counter(
        [
            (*version(1, 7, 10, "A", 20), True),
            (*invalid_history[1], False),
            (*version(1, 7, 30, "C", None), True),
        ]
    )


def test_coalesce_merges_only_contiguous_equal_versions(either_spark):
    mergeable = [version(1, 7, 10, "A", 20), version(1, 7, 20, "A", 30, "u")]
    unmergeable = [version(1, 7, 31, "A", 40), version(1, 7, 40, "a", None, "u")]
    assert collect_multiset(
        rewrites.coalesce_versions(
            create_df(either_spark, HISTORY, mergeable + unmergeable), ASSETS
        )
    ) == Counter(
        [(*version(1, 7, 10, "A", 30), 2), (*unmergeable[0], 1), (*unmergeable[1], 1)]
    )


def test_rollback_reopens_versions_closed_after_cutoff(spark):
    assert collect_multiset(
        rewrites.roll_back(create_df(spark, HISTORY, VALID_HISTORY), at(20))
    ) == Counter(
        [
            VALID_HISTORY[0],
            version(1, 7, 20, "B", None, "u"),
            version(3, 8, 15, "A", None),
        ]
    )


def test_converts_history_to_change_events(either_spark):
    change_log = rewrites.to_events(
        create_df(either_spark, HISTORY, VALID_HISTORY[:3]), ASSETS
    )
    assert collect_multiset(
        change_log, "event_no", "op", "id", "asset_info", "ts_ms"
    ) == Counter(
        [
            (1, "c", 1, "A", 10),
            (2, "u", 1, "B", 20),
            (3, "d", 1, None, 30),
            (4, "c", 2, "C", 40),
        ]
    )


def test_changes_within_session_gap_form_one_session(spark):
    change_log = numbered(
        [
            ("c", 1, 7, "A", 5),
            ("u", 1, 7, "B", 15),
            ("r", 1, 7, "B", 20),
            ("d", 1, 7, None, 26),
        ]
    )
    keys = ("owner_id",)
    gap = timedelta(milliseconds=10)
    sessions = activity.merge_sessions(
        activity.activity_spans(create_df(spark, EVENT_SCHEMA, change_log), keys, gap),
        keys,
        gap,
    )
    assert collect_multiset(sessions) == Counter(
        [(7, at(5), at(15), 2, 0), (7, at(26), at(26), 1, 1)]
    )


def test_daily_net_changes_exclude_same_day_reverts(spark):
    change_log = numbered(
        [
            ("u", 1, 7, "B", 10),
            ("u", 1, 7, "A", 20),
            ("c", 2, 8, "X", 30),
            ("u", 2, 8, "Y", DAY_MS),
            ("d", 1, 7, None, DAY_MS + 5),
        ]
    )
    net_changes = source_rows.compute_daily_net_changes(
        create_df(spark, EVENT_SCHEMA, change_log),
        create_df(spark, SOURCE_SCHEMA, [(1, 7, "A")]),
        ASSETS,
    )
    assert collect_multiset(net_changes) == Counter(
        [(2, day(0), "c", 8, "X"), (2, day(1), "u", 8, "Y"), (1, day(1), "d", 7, None)]
    )


def test_transfers_update_row_counts_for_both_owners(either_spark):
    change_log = numbered(
        [
            ("u", 1, 8, "A", 20),
            ("u", 1, 8, "B", 25),
            ("u", 1, 7, "B", 30),
            ("d", 2, 7, None, 40),
        ]
    )
    change_log = create_df(either_spark, EVENT_SCHEMA, change_log)
    source = create_df(either_spark, SOURCE_SCHEMA, [(1, 7, "A"), (2, 7, "A")])
    assert collect_multiset(
        source_rows.find_transfers(change_log, source, ASSETS, "owner_id")
    ) == Counter([(1, 1, 1, 7, 8, at(20)), (1, 2, 3, 8, 7, at(30))])
    expected = [
        (7, at(9), None),
        (7, at(10), 2),
        (7, at(20), 1),
        (8, at(20), 1),
        (8, at(30), 0),
        (7, at(40), 1),
    ]
    expected += [(5, at(40), 0), (None, at(40), None)]
    facts = create_df(
        either_spark,
        "owner_id bigint, asked timestamp_ntz",
        [row[:2] for row in expected],
    )
    owned_counts = source_rows.count_owned_rows_as_of(
        facts, "asked", change_log, source, at(10), "id", "owner_id"
    )
    assert collect_multiset(owned_counts, "owner_id", "asked", "held") == Counter(
        expected
    )


def test_derives_events_and_history_from_dumps(spark):
    rows = [
        (1, 7, "A", day(1)),
        (1, 7, "A", day(1)),
        (1, 7, "A", day(2)),
        (1, 7, "B", day(5)),
    ]
    dumps_df = create_df(
        spark,
        f"{SOURCE_SCHEMA}, dump_date date",
        [*rows, (2, 8, "X", day(1)), (2, 8, "X", day(5))],
    )
    expected_events = [
        (1, "c", "A", 1),
        (1, "u", "B", 5),
        (2, "c", "X", 1),
        (2, "d", None, 2),
        (2, "c", "X", 5),
    ]
    assert collect_multiset(
        dumps.derive_events_from_dumps(dumps_df, ASSETS),
        "id",
        "op",
        "asset_info",
        "ts_ms",
    ) == Counter(
        (*event, epoch_days * DAY_MS) for *event, epoch_days in expected_events
    )
    assert collect_multiset(
        dumps.build_history_from_dumps(dumps_df, "id", ["asset_info"])
    ) == Counter(
        [
            (1, day(1), "A", day(5), False),
            (1, day(5), "B", None, True),
            (2, day(1), "X", day(2), False),
            (2, day(5), "X", None, True),
        ]
    )


def test_delete_and_create_at_same_timestamp_is_a_rekey(spark):
    changes = [
        ("d", 5, 10),
        ("c", 3, 10),
        ("d", 3, 20),
        ("c", 4, 20),
        ("d", 4, 30),
        ("c", 6, 31),
    ]
    change_log = numbered(
        [(op, source_id, 7, "A", ts_ms) for op, source_id, ts_ms in changes]
    )
    assert collect_multiset(
        lineage.build_rekey_lineages(create_df(spark, EVENT_SCHEMA, change_log), ASSETS)
    ) == Counter([(3, 3, 3), (4, 3, 3), (5, 3, 3)])


def test_groups_owners_connected_by_shared_rows(spark):
    rows = [(1, 9), (1, 8), (2, 8), (2, 7), (3, 6), (None, 5), (None, 6)]
    holdings = create_df(spark, "id bigint, owner_id bigint", rows)
    assert collect_multiset(
        lineage.find_owner_groups(holdings, "id", "owner_id")
    ) == Counter([(7, 7, 3), (8, 7, 3), (9, 7, 3), (6, 6, 1), (5, 5, 1)])


def test_reconciles_replay_with_each_dump(spark):
    source = create_df(spark, SOURCE_SCHEMA, [(1, 7, "A"), (2, 8, "X")])
    change_log = create_df(
        spark,
        EVENT_SCHEMA,
        numbered(
            [
                ("u", 1, 7, "B", DAY_MS - 1),
                ("u", 1, 7, "C", DAY_MS),
                ("d", 2, 8, None, DAY_MS + 5),
            ]
        ),
    )
    rows = [(1, 7, "B", day(1)), (1, 7, "B", day(2)), (2, 8, "X", day(2))]
    dumps_df = create_df(
        spark, "id bigint, user_id bigint, account string, dump_date date", rows
    )
    column_mapping = {"owner_id": "user_id", "asset_info": "account"}
    mismatches = dumps.find_replay_mismatches(
        source, change_log, dumps_df, ASSETS.keyed_by("id"), column_mapping
    )
    assert collect_multiset(
        mismatches, "dump_date", "id", "problem", "asset_info", "account"
    ) == Counter(
        [
            (day(1), 2, "only_in_log", "X", None),
            (day(2), 1, "differs", "C", "B"),
            (day(2), 2, "only_in_dump", None, "X"),
        ]
    )


def test_truncation_keeps_latest_version_per_second(spark):
    history = [
        version(1, 7, 1100, "A", 1900),
        version(1, 7, 1900, "B", 2999),
        version(1, 7, 2999, "C", None),
    ]
    truncated = rewrites.truncate_to_seconds(
        create_df(spark, HISTORY, history), ASSETS, {"asset_info": "account"}
    )
    assert collect_multiset(
        truncated, "effective_start_ts", "account", "effective_end_ts"
    ) == Counter([(at(1000), "B", at(2000)), (at(2000), "C", None)])


def test_late_event_interval_starts_at_its_capture_time(either_spark):
    change_log = numbered(
        [
            ("c", 1, 7, "A", 10),
            ("d", 1, 7, None, 30),
            ("u", 1, 7, "late", 20),
            ("c", 2, 7, "B", 40),
        ]
    )
    intervals = reports.build_event_intervals(
        create_df(either_spark, EVENT_SCHEMA, change_log), ASSETS, "since", "until"
    )
    assert collect_multiset(intervals, "seq", "since", "until") == Counter(
        [(1, at(10), at(20)), (3, at(20), at(30)), (4, at(40), None)]
    )


def test_event_is_counted_in_every_sliding_window_containing_it(spark):
    change_log = numbered(
        [
            ("c", 1, 7, "A", 20),
            ("u", 1, 7, "B", 30),
            ("d", 1, 7, None, 39),
            (None, 1, 7, None, 39),
        ]
    )
    rates = activity.change_rates(
        create_df(spark, EVENT_SCHEMA, change_log),
        timedelta(milliseconds=20),
        timedelta(milliseconds=10),
    )
    assert collect_multiset(rates) == Counter(
        [(at(10), 1, 0, 0, 0), (at(20), 1, 1, 1, 1), (at(30), 0, 1, 1, 1)]
    )
