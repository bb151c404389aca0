"""Tests that redelivered events are never applied twice. The malformed messages are synthetic."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pastward.plans.datasets import ASSETS
from pastward.streaming.idempotent import start_idempotent_consumer
from tests.streams import MESSAGE_SCHEMA, messages
from tests.support import at, expected_history, is_usable, random_events, version

TABLES = ("history", "quarantine", "too_old")
COLUMNS = tuple(ASSETS.history_types)
HORIZON = timedelta(milliseconds=30)


def reserialize_json(text):
    return json.dumps(dict(reversed(json.loads(text).items())), indent=1).replace(
        "A", "\\u0041"
    )


def test_deduplicates_regardless_of_serialization_and_evicts_expired_state(box):
    topic = box.feed("topic", MESSAGE_SCHEMA)

    def consume_and_count_state_rows(rows):
        box.deliver(topic, rows)
        query = start_idempotent_consumer(
            box.spark, topic=topic, spec=ASSETS, horizon=HORIZON, **box.paths(*TABLES)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    initial_messages = messages(
        [(1, "c", 1, 7, "A", 0), (2, "u", 1, 7, "B", 30), (3, "d", None, 8, None, 30)]
    )
    assert consume_and_count_state_rows(initial_messages) == 3
    duplicates = [
        (4, reserialize_json(initial_messages[0][1]), at(0)),
        (5, '{"op": "d", "ownerId": 8, "ts_ms": 30}', at(0)),
    ]
    later_messages = messages(
        [
            (6, "c", 2, 9, "just in time", 0),
            (7, "d", 2, 9, None, 900),
            (8, "c", 1, 7, "A", 0),
        ]
    )
    assert consume_and_count_state_rows(duplicates + later_messages) == 1
    assert box.rows("history", *COLUMNS, "opening_seq") == Counter(
        [
            (*version(1, 7, 0, "A", 30), 1),
            (*version(1, 7, 30, "B", None, "u"), 2),
            (*version(2, 9, 0, "just in time", 900), 6),
        ]
    )
    assert box.rows("too_old", "seq", "asset_info") == Counter([(8, "A")])


def test_retries_and_replays_are_idempotent_and_out_of_order_message_raises(
    box, fail_next_commit
):
    rng, log = random.Random(3), []
    for seq, *event, ts_ms in random_events(150, seed=3):
        content = (
            rng.choice(log[-20:])[1:]
            if log and rng.random() < 0.3
            else (*event, ts_ms + seq)
        )
        log.append((3 * seq, *content))
    applied_events, late_seqs, max_ts_ms = {}, [], 0
    for event in filter(is_usable, log):
        if event[5] < (max_ts_ms := max(max_ts_ms, event[5])) - 30:
            late_seqs.append(event[:1])
        else:
            applied_events.setdefault(event[1:], event)

    topic = box.feed("topic", MESSAGE_SCHEMA)
    consume = box.job(
        start_idempotent_consumer, *TABLES, topic=topic, spec=ASSETS, horizon=HORIZON
    )
    box.deliver(topic, messages(log[:70]))
    consume()
    box.deliver(topic, [*messages(log[5:9] + log[70:]), (999, "{", at(0))])
    fail_next_commit(box.table("history").path)
    with pytest.raises(StreamingQueryException, match="InjectedFailure"):
        consume()
    consume()
    consume(checkpoint=f"{box.folder}/fresh")
    assert (box.rows("history", *COLUMNS), box.table("history").version()) == (
        expected_history(applied_events.values()),
        2,
    )
    assert box.rows("too_old", "seq") == Counter(late_seqs) != Counter()
    assert box.rows("quarantine", "seq")[(999,)] == 1

    box.deliver(topic, messages([(4, "c", 1, 7, "never consumed", 500)]))
    with pytest.raises(
        StreamingQueryException, match="1 in partition 0, from seq 4 to 4"
    ):
        consume()
