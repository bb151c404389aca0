"""Batch jobs can be safely retried after a failure at any commit. Malformed records are synthetic test data."""

import json
from collections import Counter
from pathlib import Path

import pytest

from pastward.jobs import capture, loading, maintenance, reporting
from pastward.operators import rewrites
from pastward.operators.sketches import estimate_distinct_keys
from pastward.plans.datasets import ASSET_ROWS, ASSETS, FORMER_NAMES
from pastward.sources.feeds import FolderFeed
from pastward.sources.tables import CommitConflict, Table
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    RAW_MESSAGE_SCHEMA,
    InjectedFailure,
    at,
    collect_multiset,
    make_envelope,
    expected_history,
    create_df,
    is_usable,
    message,
    random_events,
    version,
)

CHANGE_LOG = random_events(120, seed=5)
BAD_SEQS = Counter(
    (event[0],) for event in CHANGE_LOG if event[1] in "cu" and not is_usable(event)
)
STORED_HISTORY = [
    version(1, 17, 2, "old", 3),
    version(1, 17, 3, "old", None, "u"),
    version(9, 99, 1, "other", None),
]
SOURCE_SCHEMA = "id bigint, owner_id bigint, asset_info string"


@pytest.fixture
def paths(tmp_path):
    return {name: f"{tmp_path}/{name}" for name in ("history", "quarantine")}


@pytest.fixture
def seeded(spark, paths):
    return loading.seed_history(
        spark,
        rows=create_df(spark, HISTORY, STORED_HISTORY),
        spec=ASSETS,
        history=paths["history"],
    )


def test_backfill_overwrites_table_and_merge_resumes_from_it(spark, paths, seeded):
    for _ in range(2):
        loading.backfill_history(
            spark,
            events=create_df(spark, EVENT_SCHEMA, CHANGE_LOG[:70]),
            spec=ASSETS,
            **paths,
        )
        assert collect_multiset(seeded.read()) == expected_history(CHANGE_LOG[:70])
    loading.merge_changes(
        spark, records=create_df(spark, EVENT_SCHEMA, CHANGE_LOG), spec=ASSETS, **paths
    )
    assert collect_multiset(seeded.read()) == expected_history(CHANGE_LOG)
    assert collect_multiset(Table(spark, paths["quarantine"]).read(), "seq") == BAD_SEQS


def test_merge_is_atomic_and_idempotent(spark, paths, seeded, fail_next_commit):
    def merge():
        loading.merge_changes(
            spark,
            records=create_df(spark, EVENT_SCHEMA, CHANGE_LOG),
            spec=ASSETS,
            **paths,
        )

    fail_next_commit(seeded.path)
    with pytest.raises(InjectedFailure):
        merge()
    assert collect_multiset(seeded.read()) == Counter(STORED_HISTORY)

    merge()
    merge()
    assert (collect_multiset(seeded.read()), seeded.version()) == (
        expected_history(CHANGE_LOG, STORED_HISTORY),
        1,
    )
    assert collect_multiset(Table(spark, paths["quarantine"]).read(), "seq") == BAD_SEQS


def test_catch_up_resumes_between_feeds(spark, paths, seeded):
    events = [
        (9, "u", 1, 17, "event", 10),
        (1, "u", 1, 17, "message", 20),
        (1, "d", 1, 17, None, 30),
    ]
    backlogs = [
        loading.Backlog("events", create_df(spark, EVENT_SCHEMA, events[:1])),
        loading.Backlog(
            "messages",
            create_df(
                spark, RAW_MESSAGE_SCHEMA, [(1, message(*events[1][1:])), (2, "{")]
            ),
            "messages",
        ),
        loading.Backlog(
            "envelopes",
            create_df(
                spark,
                RAW_MESSAGE_SCHEMA,
                [(1, make_envelope(*events[2][1:])), (2, "{}")],
            ),
            "envelopes",
        ),
    ]
    loading.catch_up(spark, backlogs=backlogs[:2], spec=ASSETS, **paths)
    loading.catch_up(spark, backlogs=backlogs, spec=ASSETS, **paths)
    assert collect_multiset(seeded.read()) == expected_history(events, STORED_HISTORY)
    quarantined = collect_multiset(
        Table(spark, paths["quarantine"]).read(), "feed", "seq", "reason", "record"
    )
    assert quarantined == Counter(
        [("messages", 2, "bad_json", "{"), ("envelopes", 2, "bad_op", "{}")]
    )


def test_late_event_correction_is_idempotent(spark, paths):
    events_df = create_df(
        spark,
        EVENT_SCHEMA,
        [(1, "c", 1, 7, "A", 10), (2, "u", 1, 7, "C", 30), (3, "u", 1, 7, "B", 20)],
    )
    table = loading.backfill_history(spark, events=events_df, spec=ASSETS, **paths)
    counts = [
        loading.correct_late_events(
            spark, events=events_df, spec=ASSETS, history=table.path
        ).count()
        for _ in "12"
    ]
    assert counts == [3, 0]
    expected = [
        version(1, 7, 10, "A", 20),
        version(1, 7, 20, "B", 30, "u"),
        version(1, 7, 30, "C", None, "u"),
    ]
    assert collect_multiset(table.read()) == Counter(expected)


def test_normalize_and_redrive_are_idempotent(spark, tmp_path, fail_next_commit):
    wrapped_envelope = json.dumps(
        {"payload": json.loads(make_envelope("u", 1, 7, "B", 20))}
    )
    payloads = [
        make_envelope("c", 1, 7, "A", 10),
        wrapped_envelope,
        "{",
        make_envelope("c", 1, 7, "A", 1, "mail"),
    ]
    envelopes_df = create_df(spark, RAW_MESSAGE_SCHEMA, enumerate(payloads))
    table_paths = {
        "events": f"{tmp_path}/events",
        "dead_letters": f"{tmp_path}/letters",
    }
    for _ in range(2):
        events, dead_letters = capture.normalize_envelopes(
            spark, envelopes=envelopes_df, spec=ASSETS, **table_paths
        )
    assert events.progress().counts == {
        "envelopes": {"accepted": 1, "rejected": 2, "skipped": 1}
    }

    fail_next_commit(dead_letters.path)
    with pytest.raises(InjectedFailure):
        capture.redrive_dead_letters(spark, spec=ASSETS, **table_paths)
    for _ in range(2):
        capture.redrive_dead_letters(spark, spec=ASSETS, **table_paths)
    assert collect_multiset(events.read(), "seq", "asset_info", "event_ts") == Counter(
        [(0, "A", at(10)), (1, "B", at(20))]
    )
    assert collect_multiset(dead_letters.read(), "seq", "reject_reason") == Counter(
        [(2, "bad_json")]
    )


def test_routing_writes_each_table_to_sanitized_partition_dir(spark, tmp_path):
    table_names = ["asset", "Asset", "../../escape", "x" * 400]
    envelopes_df = create_df(
        spark,
        RAW_MESSAGE_SCHEMA,
        enumerate(
            [
                *(make_envelope("c", 1, 7, "A", 1, name) for name in table_names),
                None,
                "{",
            ]
        ),
    )
    routed = capture.route_envelopes(
        spark, envelopes=envelopes_df, target=str(tmp_path)
    )
    partition_dirs = {
        Path(file).parent.name.lower() for file in routed.read().inputFiles()
    }
    assert (
        len(partition_dirs) == 5
        and {"destination=testdb.asset", "destination=unroutable"} < partition_dirs
    )
    assert collect_multiset(routed.read(), "seq", "value") == collect_multiset(
        envelopes_df
    )


def test_republishing_does_not_duplicate_messages(spark, tmp_path):
    topic = FolderFeed(str(tmp_path))
    for count in (2, 3, 3):
        capture.publish_events(
            spark,
            events=create_df(spark, EVENT_SCHEMA, CHANGE_LOG[:count]),
            spec=ASSETS,
            topic=topic,
        )
    assert collect_multiset(topic.read(spark), "seq") == Counter([(1,), (2,), (3,)])


def test_restarted_feed_writes_snapshot_exactly_once(spark, tmp_path, fail_next_commit):
    def start_feed(source_rows, events):
        source_df = create_df(spark, SOURCE_SCHEMA, source_rows)
        events_df = create_df(spark, EVENT_SCHEMA, events)
        return capture.start_feed(
            spark,
            source=source_df,
            taken_at=at(5),
            events=events_df,
            spec=ASSETS,
            target=str(tmp_path),
        )

    fail_next_commit(str(tmp_path))
    with pytest.raises(InjectedFailure):
        start_feed([(1, 7, "A"), (2, 7, "B")], CHANGE_LOG[:1])
    start_feed([(1, 7, "A"), (2, 7, "B")], CHANGE_LOG[:1])
    feed = start_feed([(3, 7, "added since")], CHANGE_LOG[:2])
    assert collect_multiset(feed.read(), "phase", "position") == Counter(
        [("snapshot", 1), ("snapshot", 2), ("log", 1), ("log", 2)]
    )


def test_mirror_applies_change_log_incrementally(spark, tmp_path):
    source_df = create_df(spark, SOURCE_SCHEMA, [(1, 7, "A"), (2, 7, "B"), (3, 7, "C")])
    change_log = [
        (1, "d", 1, 7, None, 1),
        (2, "d", 2, 7, None, 1),
        (3, "r", 1, 8, "back", 0),
        (4, "u", 3, 8, None, 2),
    ]
    for count in (2, 4, 4):
        events_df = create_df(spark, EVENT_SCHEMA, change_log[:count])
        mirror = capture.mirror_source(
            spark,
            source=source_df,
            events=events_df,
            spec=ASSET_ROWS,
            mirror=str(tmp_path),
        )
    assert (collect_multiset(mirror.read()), mirror.version()) == (
        Counter([(1, 8, "back", 3), (3, 7, "C", None)]),
        2,
    )


def test_archive_recovers_from_failure_between_commits(
    spark, tmp_path, seeded, fail_next_commit
):
    def archive():
        return maintenance.archive_history(
            spark,
            spec=ASSETS,
            cutoff=at(3),
            history=seeded.path,
            archive=f"{tmp_path}/archive",
        )

    fail_next_commit(seeded.path)
    with pytest.raises(InjectedFailure):
        archive()
    archive()
    expected_tiers = zip(STORED_HISTORY, ["archive", "live", "live"])
    assert collect_multiset(archive().drop("archive_month")) == Counter(
        (*row, tier) for row, tier in expected_tiers
    )


def test_in_place_repair_preserves_progress_and_is_idempotent(spark, paths):
    table = loading.backfill_history(
        spark, events=create_df(spark, EVENT_SCHEMA, CHANGE_LOG), spec=ASSETS, **paths
    )
    progress = table.progress()
    repaired_counts = [
        maintenance.repair_history(spark, spec=ASSETS, history=table.path)
        .filter("repaired")
        .count()
        for _ in range(2)
    ]
    assert (
        repaired_counts[0] > 0
        and repaired_counts[1] == 0
        and table.progress() == progress
    )


def test_rewrite_does_not_overwrite_concurrent_merge(spark, paths, seeded, monkeypatch):
    original_repair = rewrites.repair

    def repair_with_concurrent_merge(history_df, spec):
        loading.merge_changes(
            spark,
            records=create_df(spark, EVENT_SCHEMA, CHANGE_LOG),
            spec=spec,
            **paths,
        )
        return original_repair(history_df, spec)

    monkeypatch.setattr(rewrites, "repair", repair_with_concurrent_merge)
    with pytest.raises(CommitConflict):
        maintenance.repair_history(spark, spec=ASSETS, history=seeded.path)
    assert collect_multiset(seeded.read()) == expected_history(
        CHANGE_LOG, STORED_HISTORY
    )


def test_changes_can_be_replayed_after_rollback(spark, paths):
    change_log = [(1, "c", 1, 7, "A", 10), (2, "u", 1, 7, "wrong", 20)]
    table = loading.backfill_history(
        spark, events=create_df(spark, EVENT_SCHEMA, change_log), spec=ASSETS, **paths
    )
    maintenance.roll_back_history(spark, spec=ASSETS, moment=at(15), history=table.path)
    loading.merge_changes(
        spark,
        records=create_df(spark, EVENT_SCHEMA, [(2, "u", 1, 7, "B", 25)]),
        spec=ASSETS,
        **paths,
    )
    assert collect_multiset(table.read()) == Counter(
        [version(1, 7, 10, "A", 25), version(1, 7, 25, "B", None, "u")]
    )


def test_strict_migration_fails_on_constraint_violation(spark, tmp_path):
    invalid_df = create_df(spark, HISTORY, [version(1, 7, 1, "x" * 256, None)])
    job_kwargs = {
        "rows": invalid_df,
        "renames": FORMER_NAMES,
        "target": f"{tmp_path}/new",
        "violations": f"{tmp_path}/bad",
    }
    with pytest.raises(ValueError, match="account_too_long"):
        maintenance.migrate_history(spark, spec=ASSETS, strict=True, **job_kwargs)
    assert not Table(spark, job_kwargs["target"]).exists()

    assert (
        maintenance.migrate_history(spark, spec=ASSETS, **job_kwargs).read().count()
        == 1
    )
    assert collect_multiset(
        Table(spark, job_kwargs["violations"]).read(), "user_id", "violation"
    ) == Counter([(7, "account_too_long")])


def test_purge_reports_all_paths_still_containing_purged_rows(
    spark, tmp_path, fail_next_commit
):
    purged_row = version(1, 7, 1, "gone", 5)
    retained_rows = [
        version(2, 8, 1, "left", 5),
        version(2, 8, 20, "back", None),
        version(3, 9, 1, "late", 11),
    ]
    table = loading.seed_history(
        spark,
        rows=create_df(spark, HISTORY, [purged_row, *retained_rows]),
        spec=ASSETS,
        history=f"{tmp_path}/history",
    )
    fail_next_commit(table.path)
    with pytest.raises(InjectedFailure):
        table.write(create_df(spark, HISTORY, [purged_row]))
    maintenance.purge_history(
        spark,
        history=table.path,
        spec=ASSETS,
        cutoff=at(10),
        report=f"{tmp_path}/report",
    )
    assert collect_multiset(table.read()) == Counter(retained_rows)

    reported_paths = {
        row.path for row in Table(spark, f"{tmp_path}/report").read().collect()
    }
    data_dirs = {str(path) for path in tmp_path.glob("history/data/*/*")}
    dirs_with_purged_rows = {
        path
        for path in data_dirs
        if not spark.read.parquet(path).filter("owner_id = 7").isEmpty()
    }
    assert (
        len(dirs_with_purged_rows) == 2
        and reported_paths & data_dirs == dirs_with_purged_rows
    )


def test_resync_leaves_one_current_version_per_owner_matching_source(spark, tmp_path):
    stored_rows = [
        version(1, 7, 1, "A", None),
        version(2, 7, 2, "B", None),
        version(3, 8, 1, "stale", None),
        version(4, 9, 1, "D", None),
    ]
    source_df = create_df(
        spark,
        "id bigint, owner_id bigint, asset_info string",
        [(1, 7, "A"), (2, 7, "B"), (3, 8, "C"), (0, 8, "E")],
    )
    table = loading.seed_history(
        spark,
        rows=create_df(spark, HISTORY, stored_rows),
        spec=ASSETS,
        history=str(tmp_path),
    )
    expected = {
        version(1, 7, 1, "A", 50): "closed",
        version(2, 7, 2, "B", None): "unchanged",
        version(3, 8, 1, "stale", 50): "closed",
        version(3, 8, 50, "C", None, "r"): "opened",
        version(4, 9, 1, "D", 50): "closed",
    }
    for actions in (expected.values(), ["unchanged"] * 5):
        result_df = maintenance.resync_history(
            spark, history=table.path, source=source_df, taken_at=at(50), spec=ASSETS
        )
        assert collect_multiset(result_df) == Counter(
            (*row, action) for row, action in zip(expected, actions)
        )
        assert (collect_multiset(table.read()), table.version()) == (
            Counter(list(expected)),
            1,
        )


def test_daily_summaries_aggregate_change_log_incrementally(spark, tmp_path):
    for count in (50, 120, 120):
        events_df = create_df(spark, EVENT_SCHEMA, CHANGE_LOG[:count])
        summaries = reporting.summarize_activity(
            spark, events=events_df, key="owner_id", target=str(tmp_path)
        )
    changes = [event for event in CHANGE_LOG if event[1] in "cud"]
    totals_df = summaries.read().groupBy("events").agg(estimate_distinct_keys())
    assert collect_multiset(totals_df) == Counter(
        [(len(changes), len({event[3] for event in changes}))]
    )
