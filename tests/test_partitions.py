"""An owner's events merge into one history across topic partitions. Malformed messages are synthetic test data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from pastward.plans.datasets import ASSETS
from pastward.streaming.partitions import (
    OVERTAKEN,
    drain_partitions,
    compute_low_watermark,
    start_partitioned_consumer,
)
from tests.streams import MESSAGE_SCHEMA, Sandbox
from tests.support import (
    at,
    collect_multiset,
    expected_history,
    create_df,
    is_usable,
    message,
    random_events,
    version,
)

COLUMNS = tuple(ASSETS.history_types)


def random_partitions(seed):
    """Generate three partitions of (broker timestamp, event) with tied, out-of-order and null timestamps."""
    rng = random.Random(seed)
    partitions = [[], [], []]
    for seq, *event in random_events(120, seed):
        rng.choice(partitions).append(
            (
                None if seq % 17 == 1 else seq // 4 - rng.choice([0, 0, 0, 9]),
                tuple(event),
            )
        )
    return partitions


def merged_order(partitions):
    keyed_events = []
    for partition_id, records in enumerate(partitions):
        running_max_ts = accumulate(
            (float("-inf") if ts is None else ts for ts, _ in records), max
        )
        keyed_events += [
            ((ts, partition_id, offset), *records[offset][1])
            for offset, ts in enumerate(running_max_ts)
        ]
    return sorted(keyed_events)


class Topic:
    def __init__(self, box, partitions, **settings):
        self.box = box
        self.feed = box.feed("topic", MESSAGE_SCHEMA)
        settings |= {"topic": self.feed, "partitions": partitions, "spec": ASSETS}
        self.consume = box.job(
            start_partitioned_consumer, "history", "inbox", "quarantine", **settings
        )

    def deliver(self, rows):
        messages = [
            (partition_id, offset, event and message(*event), at(ts))
            for partition_id, offset, ts, event in rows
        ]
        self.feed.append(
            create_df(self.box.spark, f"partition int, {MESSAGE_SCHEMA}", messages)
        )

    def deliver_between(self, partitions, start_offsets, end_offsets):
        self.deliver(
            (p, i, *records[i])
            for p, records in enumerate(partitions)
            for i in range(len(records))[start_offsets[p] : end_offsets[p]]
        )

    def drain(self):
        paths = {name: self.box.table(name).path for name in ("history", "inbox")}
        return drain_partitions(self.box.spark, topic=self.feed, spec=ASSETS, **paths)


def test_history_follows_merged_order_despite_lag_failures_and_replay(
    box, fail_next_commit
):
    partitions = random_partitions(1)
    topic = Topic(box, 3)
    ordered_events = merged_order(partitions)
    topic.deliver_between(partitions, (0, 0, 0), (30, 5, 12))
    topic.consume()
    watermark_index = [sort_key[1:] for sort_key, *_ in ordered_events].index((1, 4))
    assert (
        box.rows("history", *COLUMNS)
        == expected_history(ordered_events[: watermark_index + 1])
        != Counter()
    )

    topic.deliver_between(partitions, (30, 5, 12), (None, None, None))
    for table in ("inbox", "history"):
        fail_next_commit(box.table(table).path)
        with pytest.raises(StreamingQueryException, match="InjectedFailure"):
            topic.consume()
    topic.consume(checkpoint=f"{box.folder}/fresh")
    history_df = topic.drain()

    assert collect_multiset(history_df, *COLUMNS) == expected_history(ordered_events)
    offsets_by_version = {
        (*event[2:4], at(event[5])): event[0][1:]
        for event in filter(is_usable, ordered_events)
        if event[1] != "d"
    }
    assert {
        row[:3]: (row.partition_no, row.partition_offset)
        for row in history_df.collect()
    } == offsets_by_version
    invalid_offsets = (
        event[0][1:]
        for event in ordered_events
        if event[1] in "cu" and not is_usable(event)
    )
    assert box.rows("quarantine", "partition", "seq") == Counter(invalid_offsets)


def test_empty_partition_stalls_watermark_without_changing_final_history(
    slicing_spark, tmp_path
):
    partitions, topic = random_partitions(2), Topic(
        box := Sandbox(slicing_spark, tmp_path), 4
    )
    topic.deliver_between(partitions, (0, 0, 0), (None, None, None))
    with pytest.raises(ValueError, match="not read yet"):
        topic.drain()
    topic.consume()
    ordered_events = merged_order(partitions)
    null_ts_events = [event for event in ordered_events if event[0][0] == float("-inf")]
    assert (
        box.rows("history", *COLUMNS) == expected_history(null_ts_events)
        and len(null_ts_events) < 3
    )
    assert collect_multiset(topic.drain(), *COLUMNS) == expected_history(ordered_events)


def test_late_event_beyond_max_lag_is_counted_and_applied(box):
    topic = Topic(box, 2, max_lag=timedelta(milliseconds=100))
    topic.deliver([(0, 0, 10, ("c", 1, 7, "A", 10)), (0, 1, 500, None)])
    topic.consume()
    assert box.rows("history", *COLUMNS) == Counter([version(1, 7, 10, "A", None)])
    topic.deliver([(1, 0, 5, ("d", 1, 7, None, 20))])
    topic.consume()
    assert box.rows("history", *COLUMNS) == Counter([version(1, 7, 10, "A", 20)])
    assert box.table("history").progress().counts == {"topic": {OVERTAKEN: 1}}

    topic.deliver([(2, 0, 600, ("c", 1, 7, "A", 30))])
    with pytest.raises(StreamingQueryException, match="more than the 2 partitions"):
        topic.consume()


def test_low_watermark_uses_slowest_partition_and_breaks_ties_by_lowest_id():
    assert compute_low_watermark({"0": 9, "1": 5, "2": 5}, 3) == (5, 1)
    assert compute_low_watermark({"0": 9000, "1": 5}, 3, timedelta(milliseconds=2)) == (
        7000,
        1,
    )
