"""Streaming jobs produce the same tables regardless of batch boundaries, failures and restarts.

The malformed records are synthetic test data.
"""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pastward.operators.grouping import BROADCAST_KEYS
from pastward.plans.datasets import ASSETS, PROBES
from pastward.plans.streams import CAPTURED_TABLES, EVOLVING_ASSETS
from pastward.sources.feeds import FolderFeed, KafkaFeed
from pastward.streaming import facts, views
from pastward.streaming.consumer import start_consumer, start_multi_table_consumer
from pastward.streaming.deduplication import start_deduplication
from pastward.streaming.end_to_end import (
    start_capture_to_history,
    start_snapshot_to_history,
)
from pastward.streaming.health import HealthLimits, start_monitored_consumer
from pastward.streaming.producer import start_producer, start_snapshot_producer
from pastward.streaming.reordering import start_reordering_consumer
from tests.streams import MESSAGE_SCHEMA, MINUTE_MS, messages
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
    numbered,
    random_events,
    count_scanned_rows,
    setting,
    version,
)

PROBE_SCHEMA = "probe_id bigint, owner_id bigint, probe_ts timestamp_ntz"
CHANGE_LOG = random_events(150, seed=6)


def test_producer_counts_rejects_and_publishes_each_message_once(box):
    source = box.feed("source", RAW_MESSAGE_SCHEMA)
    topic = box.feed("topic", MESSAGE_SCHEMA)
    produce = box.job(start_producer, source=source, topic=topic, spec=ASSETS)
    box.deliver(source, [(1, make_envelope("c", 1, 7, "검", 10)), (2, '{"op":"c",')])
    produce()
    box.forget_last_batch()
    box.deliver(
        source,
        [
            (3, make_envelope("c", 1, 7, "A", 15, "mail")),
            (4, make_envelope("d", 1, 7, "검", 20)),
        ],
    )
    produce()
    assert collect_multiset(topic.read(box.spark), "seq", "value") == Counter(
        [
            (1, '{"op":"c","id":1,"ownerId":7,"assetInfo":"검","ts_ms":10}'),
            (4, '{"op":"d","id":1,"ownerId":7,"assetInfo":null,"ts_ms":20}'),
        ]
    )
    assert topic.progress(box.spark).counts == {
        "source": {"accepted": 2, "rejected": 1, "skipped": 1}
    }


def test_consumer_is_idempotent_across_crash_retry_and_replay(box, fail_next_commit):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    consume = box.job(start_consumer, "history", "quarantine", topic=topic, spec=ASSETS)
    box.deliver(topic, messages(CHANGE_LOG[:60]))
    consume()

    box.deliver(topic, [*messages(CHANGE_LOG[60:]), (999, "{", at(0))])
    fail_next_commit(box.table("history").path)
    with pytest.raises(StreamingQueryException, match="InjectedFailure"):
        consume()
    assert box.rows("history") == expected_history(CHANGE_LOG[:60])
    consume()
    box.forget_last_batch()
    consume()
    consume(checkpoint=f"{box.folder}/fresh")

    assert (box.rows("history"), box.table("history").version()) == (
        expected_history(CHANGE_LOG),
        2,
    )
    invalid_seqs = [
        event[0] for event in CHANGE_LOG if event[1] in "cu" and not is_usable(event)
    ]
    assert box.rows("quarantine", "seq") == Counter(zip([*invalid_seqs, 999]))


@pytest.mark.parametrize(("batch_records", "commits"), [(50, 3), (1_000_000, 1)])
def test_backlog_is_applied_in_bounded_batches(box, batch_records, commits):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    box.deliver(topic, messages(CHANGE_LOG)[::-1])
    consume = box.job(
        start_consumer,
        "history",
        "quarantine",
        topic=topic,
        spec=ASSETS,
        batch_records=batch_records,
    )
    consume()
    consume(checkpoint=f"{box.folder}/fresh")
    assert (box.rows("history"), box.table("history").version()) == (
        expected_history(CHANGE_LOG),
        commits,
    )


def test_running_consumer_tracks_offsets_per_partition(box):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    paths = box.paths("history", "quarantine")
    query = start_consumer(
        box.spark, topic=topic, spec=ASSETS, interval="1 second", **paths
    )
    batches = [
        [(0, 50, ("c", 1, 7, "A", 10))],
        [(1, 1, ("c", 2, 8, "B", 10)), (0, 51, ("d", 1, 7, None, 20))],
    ]
    try:
        for batch in batches:
            rows = [
                (partition, seq, message(*event)) for partition, seq, event in batch
            ]
            topic.append(
                create_df(box.spark, f"partition int, {RAW_MESSAGE_SCHEMA}", rows)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert box.rows("history") == Counter(
        [version(1, 7, 10, "A", 20), version(2, 8, 10, "B", None)]
    )


def test_strict_consumer_fails_on_same_message_after_restart(box):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    events = numbered(
        [
            ("c", 1, 7, "A", 10),
            ("r", 1, 7, None, 15),
            ("u", 1, 7, None, 20),
            ("u", 1, 7, "B", 30),
        ]
    )
    box.deliver(topic, [*messages(events), (5, "{", at(0))])
    consume = box.job(
        start_consumer, "history", "quarantine", topic=topic, spec=ASSETS, strict=True
    )
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="seq 3 of partition 0: null_asset_info"
        ):
            consume()
        assert (box.rows("history"), box.table("history").version()) == (
            Counter([version(1, 7, 10, "A", None)]),
            1,
        )
        assert box.rows("quarantine", "seq", "reason") == Counter(
            [(3, "null_asset_info")]
        )


def test_producer_and_consumer_restart_independently(box):
    source = box.feed("source", RAW_MESSAGE_SCHEMA)
    topic = box.feed("topic", MESSAGE_SCHEMA)
    events = [event for event in CHANGE_LOG if event[2] is not None]
    envelopes = [(seq, make_envelope(*payload)) for seq, *payload in events]
    box.deliver(source, envelopes[:70])
    paths = box.paths("history", "quarantine")
    for query in start_capture_to_history(
        box.spark, source=source, topic=topic, spec=ASSETS, **paths
    ):
        query.awaitTermination()

    box.deliver(source, envelopes[70:])
    box.job(start_producer, source=source, topic=topic, spec=ASSETS)(
        checkpoint=f"{box.folder}/fresh"
    )
    consume = box.job(start_consumer, "history", "quarantine", topic=topic, spec=ASSETS)
    consume(checkpoint=f"{paths['checkpoint']}/consumer")
    assert box.rows("history") == expected_history(events)


def test_history_schema_evolves_when_new_column_appears(box):
    source = box.feed("source", RAW_MESSAGE_SCHEMA)
    consume = box.job(
        start_consumer,
        "history",
        "quarantine",
        topic=source,
        spec=EVOLVING_ASSETS,
        layout="envelopes",
    )
    box.deliver(source, [(1, make_envelope("c", 1, 7, "A", 10))])
    consume()
    assert "grade" not in box.table("history").read().columns
    box.deliver(source, [(2, make_envelope("u", 1, 7, "B", 20, grade=4))])
    consume()
    assert box.rows("history", "asset_info", "is_current", "grade") == Counter(
        [("A", False, None), ("B", True, 4)]
    )


def test_multi_table_consumer_routes_each_table_to_its_own_history(box):
    def make_login_envelope(ts_ms, ok):
        after_image = {"owner_id": 7, "ok": ok, "score": 0.5}
        source = {"db": "testdb", "table": "login"}
        return json.dumps(
            {"op": "u", "ts_ms": ts_ms, "after": after_image, "source": source}
        )

    source = box.feed("source", RAW_MESSAGE_SCHEMA)
    envelopes = [
        make_envelope("c", 1, 7, "A", 10),
        make_login_envelope(11, True),
        make_login_envelope(12, False),
        make_envelope("c", 1, 7, "A", 13, "Asset"),
    ]
    box.deliver(source, enumerate([*envelopes, "{"]))
    consume = box.job(start_multi_table_consumer, source=source, folder=str(box.folder))
    consume(specs={"asset": ASSETS})
    assert box.rows("unrouted", "seq") == Counter(zip([1, 2, 3, 4]))

    consume(
        specs={name: CAPTURED_TABLES[name] for name in ("asset", "login")},
        checkpoint=f"{box.folder}/fresh",
    )
    assert box.rows("history/asset") == Counter([version(1, 7, 10, "A", None)])
    assert box.rows("history/login", "ok", "effective_end_ts") == Counter(
        [(True, at(12)), (False, None)]
    )


def test_monitored_consumer_reports_metrics_and_alerts_per_batch(box):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    events = numbered([("c", 1, 7, "A", 0), ("r", 1, 7, "A", 0), ("d", 1, 7, None, 0)])
    upstream_rows = [*messages(events), (40, "{", at(40 * MINUTE_MS))]
    settings = {
        "upstream": create_df(box.spark, MESSAGE_SCHEMA, upstream_rows),
        "limits": HealthLimits(behind=timedelta(minutes=30)),
    }
    consume = box.job(
        start_monitored_consumer,
        "history",
        "quarantine",
        "health",
        topic=topic,
        spec=ASSETS,
        **settings,
    )
    for batch in (upstream_rows[:2], upstream_rows[2:]):
        box.deliver(topic, batch)
        consume()
    metric_columns = (
        "first_seq",
        "applied",
        "ignored",
        "quarantined",
        "backlog",
        "behind_ms",
        "max_delay_ms",
        "alert",
    )
    assert box.rows("health", *metric_columns) == Counter(
        [
            (1, 1, 1, 0, 2, 38 * MINUTE_MS, 2 * MINUTE_MS, "behind"),
            (3, 1, 0, 1, 0, 0, 3 * MINUTE_MS, "rejects"),
        ]
    )


def test_deduplication_stays_exact_as_old_messages_expire(box, monkeypatch):
    source = box.feed("source", MESSAGE_SCHEMA)
    topic = box.feed("topic", MESSAGE_SCHEMA)
    deduplicate = box.job(start_deduplication, "memory", source=source, topic=topic)
    batches = [
        [(1, "a", 0), (2, "b", 0), (3, None, 1), (4, None, 1), (5, "a", 50)],
        [(6, "a", 110), (7, "b", 111), (8, "c", 500)],
        [(9, "b", 120), (10, "d", 121)],
    ]
    with monkeypatch.context() as patched:
        patched.delattr(FolderFeed, "read")
        for batch in batches:
            box.deliver(
                source,
                [(seq, value, at(minute * MINUTE_MS)) for seq, value, minute in batch],
            )
            deduplicate()
    assert collect_multiset(topic.read(box.spark), "seq") == Counter(
        zip([1, 2, 3, 4, 7, 8, 10])
    )
    state_since_cutoffs = [
        collect_multiset(
            box.table("memory").read_since(minute * MINUTE_MS * 1000), "seq"
        )
        for minute in (440, 501)
    ]
    assert state_since_cutoffs == [Counter(zip(range(6, 11))), Counter()]


@pytest.mark.parametrize("limit", [0, 1000])
def test_batch_rewrites_only_affected_keys_regardless_of_join_strategy(box, limit):
    source = box.feed("source", EVENT_SCHEMA)
    run = box.job(
        start_reordering_consumer,
        "history",
        "too_late",
        "buffer",
        source=source,
        spec=ASSETS,
    )
    with setting(box.spark, BROADCAST_KEYS, limit):
        for batch in (
            numbered(("c", 1, owner, "A", 10) for owner in range(1, 6)),
            [(9, "u", 1, 3, "B", 20)],
        ):
            box.deliver(source, batch)
            run()
    assert collect_multiset(
        box.spark.read.parquet(f"{box.folder}/history/data/_commit=1"), "owner_id"
    ) == Counter({(3,): 2})
    assert len(box.rows("history")) == 6


def test_consumer_fails_on_file_behind_committed_offset(box):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    consume = box.job(start_consumer, "history", "quarantine", topic=topic, spec=ASSETS)
    box.deliver(topic, messages([(2, "c", 2, 8, "B", 10)]))
    consume()
    box.deliver(topic, messages([(1, "c", 1, 7, "A", 10)]))
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        consume()


def test_snapshot_is_published_once_before_changes(box):
    changes = box.feed("changes", EVENT_SCHEMA)
    topic = box.feed("topic", MESSAGE_SCHEMA)
    snapshot_df = create_df(
        box.spark,
        "id bigint, owner_id bigint, asset_info string",
        [(2**40, 7, "B"), (5, 7, "A"), (6, 8, "x" * 256)],
    )
    inputs = {
        "table": snapshot_df,
        "taken_at": at(10),
        "changes": changes,
        "topic": topic,
        "spec": ASSETS,
    }
    for batch, checkpoint in (
        ([(-3, "u", 5, 7, "C", 20)], "first"),
        ([(4, "d", 5, 7, None, 30)], "fresh"),
    ):
        box.deliver(changes, batch)
        paths = box.paths("history", "quarantine") | {
            "checkpoint": f"{box.folder}/{checkpoint}"
        }
        start_snapshot_to_history(box.spark, **inputs, **paths)[1].awaitTermination()
    published = [
        (row.seq, json.loads(row.value)["op"])
        for row in sorted(topic.read(box.spark).collect())
    ]
    assert published == list(enumerate("rrrud", 1))
    expected = [
        version(5, 7, 10, "A", 10, "r"),
        version(2**40, 7, 10, "B", 20, "r"),
        version(5, 7, 20, "C", 30, "u"),
    ]
    assert (box.rows("history"), box.rows("quarantine", "reason")) == (
        Counter(expected),
        Counter([("asset_info_too_long",)]),
    )


def test_kafka_snapshot_restart_resends_only_interrupted_range(box, monkeypatch):
    published_ids = []

    def fake_publish(topic, rows, key, progress):
        published_ids.append(
            sorted(json.loads(row.value)["id"] for row in rows.collect())
        )
        if len(published_ids) == 2:
            raise InjectedFailure

    def run_producer(first_id):
        snapshot_df = box.spark.range(first_id, 9).selectExpr(
            "id", "7L AS owner_id", "'A' AS asset_info"
        )
        feeds = {
            "changes": box.feed("changes", EVENT_SCHEMA),
            "topic": KafkaFeed("broker:9092", "topic"),
        }
        box.job(
            start_snapshot_producer,
            table=snapshot_df,
            taken_at=at(0),
            spec=ASSETS,
            snapshot_rows=3,
            **feeds,
        )()

    monkeypatch.setattr(KafkaFeed, "publish", fake_publish)
    with pytest.raises(InjectedFailure):
        run_producer(0)
    run_producer(8)
    assert published_ids == [[0, 1, 2], [3, 4, 5], [3, 4, 5], [6, 7, 8]]


def test_envelopes_without_source_are_routed_to_default_table(box):
    source = box.feed("source", RAW_MESSAGE_SCHEMA)
    after_image = {"id": 1, "owner_id": 7, "asset_info": "A"}
    box.deliver(
        source,
        [
            (1, json.dumps({"op": "c", "ts_ms": 10, "after": after_image})),
            (2, make_envelope("c", 1, 7, "B", 20, "other")),
        ],
    )
    box.job(start_multi_table_consumer, source=source, folder=str(box.folder))(
        specs={"asset": ASSETS}, default="asset"
    )
    assert (box.rows("history/asset"), box.rows("unrouted", "seq")) == (
        Counter([version(1, 7, 10, "A", None)]),
        Counter([(2,)]),
    )


def test_health_report_survives_crash_after_history_commit(box, fail_next_commit):
    topic = box.feed("topic", MESSAGE_SCHEMA)
    consume = box.job(
        start_monitored_consumer,
        "history",
        "quarantine",
        "health",
        topic=topic,
        spec=ASSETS,
    )
    box.deliver(topic, messages([(1, "c", 1, 7, "A", 10)]))
    consume()
    box.deliver(topic, messages([(2, "u", 1, 7, "B", 20)]))
    fail_next_commit(box.table("health").path)
    with pytest.raises(StreamingQueryException, match="InjectedFailure"):
        consume()
    consume()
    assert (
        box.rows("health", "first_seq", "backlog"),
        box.table("history").version(),
    ) == (Counter([(1, 0), (2, 0)]), 2)


def test_small_batch_prunes_scan_of_stored_results(box):
    day_ms = 1440 * MINUTE_MS
    results_table = PROBES.timed_table(box.spark, f"{box.folder}/answers")
    for month in range(1, 5):
        rows = [
            (1000 * month + i, 100 * month + i % 50, at(30 * month * day_ms + i))
            for i in range(200)
        ]
        results_table.write(
            PROBES.timed(create_df(box.spark, PROBE_SCHEMA, rows)).coalesce(1)
        )
    recent_events = [("u", 1, owner, "A", 120 * day_ms) for owner in range(400, 420)]
    events_df = create_df(
        box.spark, EVENT_SCHEMA, numbered([("u", 1, 400, "A", 0), *recent_events])
    )
    stale_df = results_table.read(narrow=facts.preceded_by(events_df, ASSETS))
    assert count_scanned_rows(stale_df) <= 2 * 200 and stale_df.count() == 80
    assert facts.get_covering_day_ranges(events_df.select("ts_ms")) == [
        (0, day_ms),
        (120 * day_ms, 121 * day_ms),
    ]


def test_late_event_merges_two_stored_sessions(box):
    source = box.feed("source", EVENT_SCHEMA)
    run = box.job(views.start_edit_sessions, "target", source=source, spec=ASSETS)
    box.deliver(
        source,
        [
            (1, "c", 1, 7, "A", 10 * MINUTE_MS),
            (2, "d", 1, 7, None, 70 * MINUTE_MS),
            (3, "c", 1, 8, "A", 0),
        ],
    )
    run()
    box.deliver(source, [(4, "u", 1, 7, "A", 40 * MINUTE_MS), (5, "u", 1, 7, "A", 0)])
    run()
    box.forget_last_batch()
    run()
    assert box.rows("target") == Counter(
        [(7, at(0), at(70 * MINUTE_MS), 4, 1), (8, at(0), at(0), 1, 0)]
    )


def test_current_state_uses_arrival_order_and_removes_deleted_keys(box):
    source = box.feed("source", EVENT_SCHEMA)
    run = box.job(views.start_current_state, "target", source=source, spec=ASSETS)
    box.deliver(source, [(1, "c", 1, 7, "A", 50), (2, "c", 2, 8, "B", 50)])
    run()
    box.deliver(
        source,
        [
            (3, "u", 3, 7, "late", 10),
            (4, "d", 2, 8, None, 60),
            (5, "u", 3, 7, None, 70),
        ],
    )
    run()
    assert box.rows("target") == Counter([(7, 3, "late", at(10), 3)])


def test_change_rates_count_retried_batch_once(box):
    source = box.feed("source", EVENT_SCHEMA)
    hour = timedelta(hours=1)
    run = box.job(
        views.start_change_rates, "target", source=source, length=hour, slide=hour
    )
    for batch in (
        [(1, "c", 1, 7, "A", 0), (2, "u", 1, 7, "A", 600 * MINUTE_MS)],
        [(3, "t", 1, 7, "A", 1)],
    ):
        box.deliver(source, batch)
        run()
    box.forget_last_batch()
    run()
    assert box.rows("target") == Counter(
        [(at(0), 1, 0, 0, 1), (at(600 * MINUTE_MS), 0, 1, 0, 0)]
    )


def test_reordering_recovers_from_crash_between_commits(box, fail_next_commit):
    events = [(*event[:5], event[5] + event[0] // 2) for event in CHANGE_LOG]
    on_time_events = []
    late_events = []
    max_ts_by_owner = {}
    for event in filter(is_usable, events):
        max_ts_by_owner[event[3]] = max(max_ts_by_owner.get(event[3], 0), event[5])
        (
            on_time_events
            if event[5] >= max_ts_by_owner[event[3]] - 15
            else late_events
        ).append(event)

    source = box.feed("source", EVENT_SCHEMA)
    tolerance = timedelta(milliseconds=15)
    tables = ("history", "too_late", "buffer")
    run = box.job(
        start_reordering_consumer,
        *tables,
        source=source,
        spec=ASSETS,
        tolerance=tolerance,
    )
    box.deliver(source, events[:50])
    run()
    box.deliver(source, events[50:100])
    fail_next_commit(box.table("buffer").path)
    with pytest.raises(StreamingQueryException, match="InjectedFailure"):
        run()
    box.deliver(source, events[100:])
    run()
    assert box.rows("history") == expected_history(
        sorted(on_time_events, key=lambda event: event[5])
    )
    assert box.rows("too_late", "seq") == Counter((event[0],) for event in late_events)
    assert box.table("buffer").read().count() < len(on_time_events)


def test_enrichment_deduplicates_facts(box):
    probes = box.feed("probes", PROBE_SCHEMA)
    history_df = create_df(box.spark, HISTORY, [version(1, 7, 10, "A", 20)])
    run = box.job(
        facts.start_enrichment,
        "target",
        facts=probes,
        columns=PROBES,
        history=history_df,
        spec=ASSETS,
    )
    for batch in (
        [(1, 7, at(10))] * 2,
        [(1, 7, at(10)), (2, 7, at(20)), (3, None, None)],
    ):
        box.deliver(probes, batch)
        run()
    assert box.rows("target", "probe_id", "asset_info") == Counter(
        [(1, "A"), (2, None), (3, None)]
    )


def test_late_change_corrects_stored_as_of_result(box):
    probes = box.feed("probes", PROBE_SCHEMA)
    changes = box.feed("changes", EVENT_SCHEMA)
    history_df = create_df(box.spark, HISTORY, [version(1, 7, 0, "A", None)])
    inputs = {"facts": probes, "changes": changes, "history": history_df}
    run = box.job(
        facts.start_live_as_of, "target", "log", columns=PROBES, spec=ASSETS, **inputs
    )
    box.deliver(probes, [(1, 7, at(5)), (2, 7, at(15)), (3, 7, at(35))])
    box.deliver(changes, [(1, "u", 1, 7, "C", 30)])
    run()
    assert box.rows("target", "probe_id", "asset_info") == Counter(
        [(1, "A"), (2, "A"), (3, "C")]
    )
    box.deliver(changes, [(2, "d", 1, 7, None, 15)])
    run()
    assert box.rows("target", "probe_id", "asset_info") == Counter(
        [(1, "A"), (2, None), (3, "C")]
    )


def test_alerts_join_facts_and_changes_regardless_of_arrival_order(box):
    probes = box.feed("probes", PROBE_SCHEMA)
    changes = box.feed("changes", EVENT_SCHEMA)
    inputs = {"facts": probes, "changes": changes, "columns": PROBES, "spec": ASSETS}
    run = box.job(
        facts.start_recent_change_alerts, "target", "fact_log", "change_log", **inputs
    )
    box.deliver(probes, [(1, 7, at(25 * MINUTE_MS))])
    box.deliver(
        changes,
        [(1, "u", 1, 7, "A", 25 * MINUTE_MS), (2, "u", 1, 8, "A", 90 * MINUTE_MS)],
    )
    run()
    box.deliver(
        probes,
        [
            (1, 7, at(25 * MINUTE_MS)),
            (2, 8, at(100 * MINUTE_MS)),
            (3, 8, at(100 * MINUTE_MS + 1)),
        ],
    )
    box.deliver(
        changes,
        [
            (3, "d", 1, 7, None, 15 * MINUTE_MS),
            (4, "d", 1, 7, None, 15 * MINUTE_MS - 1),
        ],
    )
    run()
    assert box.rows("target", "probe_id", "changes", "last_seq") == Counter(
        [(1, 2, 3), (2, 1, 2)]
    )
