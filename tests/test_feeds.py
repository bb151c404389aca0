"""Tests for feeds and per-table offset tracking."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id, timestamp_millis

from pastward.sources.batches import OutOfOrder, prepare_batch
from pastward.sources.feeds import FolderFeed, KafkaFeed, from_kafka, to_kafka
from pastward.sources.ledger import Ledger
from pastward.sources.progress import Progress
from pastward.sources.tables import Table
from pastward.streaming.runner import split_into_ranges
from tests.support import (
    RAW_MESSAGE_SCHEMA,
    InjectedFailure,
    at,
    collect_multiset,
    create_df,
    setting,
)

PARTITIONED_SCHEMA = "partition int, seq bigint"


def test_offsets_are_tracked_per_partition(spark):
    records_df = create_df(
        spark, PARTITIONED_SCHEMA, [(0, 4), (0, 5), (0, 6), (1, 5), (2, -3)]
    )
    progress = Progress(
        {"feed": {"0": 5, "1": 5}, "other": {"2": 9}}, {"feed": {"read": 7}}
    )
    batch = prepare_batch(records_df, "feed", progress)
    assert collect_multiset(batch.records) == Counter([(0, 6), (2, -3)])
    assert batch.progress.offsets == {
        "feed": {"0": 6, "1": 5, "2": -3},
        "other": {"2": 9},
    }
    assert (batch.counts, batch.progress.counts) == ({"read": 2}, {"feed": {"read": 9}})


def measure(spark, seqs, progress, feed="feed"):
    return prepare_batch(create_df(spark, "seq bigint", zip(seqs)), feed, progress)


def test_replays_are_skipped_but_unseen_record_below_offset_raises(spark, tmp_path):
    batches = [[-(2**63), -32768, -1, 0], [2, 4, 6], [10, 11, 12], [32768, 32770]]
    batches += [[2**40 + 2 * i] for i in range(15)]
    progress = Progress(home=str(tmp_path))
    for seqs in batches:
        progress = measure(spark, seqs, progress).progress
    for replayed_seqs in ([4, 4], [0, 6, 11], sum(batches, [])):
        assert measure(spark, replayed_seqs, progress).progress == progress
    assert measure(spark, [12, 2**63 - 1], progress).size == 1
    for unseen_seq, other_seqs in (
        (1, []),
        (5, [2, 4, 6]),
        (32769, [2**50]),
        (-2, [-1]),
        (10**9, []),
    ):
        with pytest.raises(
            OutOfOrder,
            match=f"1 in partition 0, from seq {unseen_seq} to {unseen_seq}$",
        ):
            measure(spark, [unseen_seq, *other_seqs], progress)


def test_kafka_feed_does_not_use_ledger(spark, tmp_path):
    topic = KafkaFeed("broker:9092", "feed")
    progress = measure(spark, [2, 6], Progress(home=str(tmp_path)), topic).progress
    assert (measure(spark, [4], progress, topic).size, list(tmp_path.iterdir())) == (
        0,
        [],
    )


def test_failed_commit_is_not_counted_or_marked_as_applied(
    spark, tmp_path, fail_next_commit
):
    table = Table(spark, str(tmp_path))
    fail_next_commit(table.path)
    with pytest.raises(InjectedFailure):
        measure(spark, [1, 2, 3], table.progress()).write_to(table, lambda df: df)
    for seqs in ([1, 3], [1, 3], [5]):
        measure(spark, seqs, table.progress()).write_to(table, lambda df: df)
    table.compact()
    assert table.progress().counts == {"feed": {"read": 3}}
    with pytest.raises(OutOfOrder):
        measure(spark, [2], table.progress())
    written_paths = set(map(str, tmp_path.glob("applied/*/*")))
    assert written_paths - set(table.superseded_paths()) >= set(
        table.progress().own_ledger("feed").paths
    )
    assert len(written_paths & set(table.superseded_paths())) == 2


def test_batch_count_ledger_write_and_replay_check_use_one_action(spark, tmp_path):
    def next_execution_id():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .last()
            .executionId()
        )

    progress = measure(spark, [1, 2], Progress(home=f"{tmp_path}/applied")).progress
    id_before_write = next_execution_id()
    spark.range(1).write.parquet(f"{tmp_path}/plain")
    id_after_write = next_execution_id()
    assert measure(spark, [3, 5], progress).counts == {"read": 2}
    assert next_execution_id() - id_after_write == id_after_write - id_before_write


def test_ledger_compaction_limits_part_count_and_retains_all_batches():
    ledger, batches_by_part = Ledger("folder", []), {}
    for batch in range(1000):
        ledger, compacted = ledger.grown()
        batches_by_part[ledger.parts[-1]] = [
            *(
                prior_batch
                for part in compacted.parts
                for prior_batch in batches_by_part[part]
            ),
            batch,
        ]
        assert len(ledger.parts) < 10
    assert [batch for part in ledger.parts for batch in batches_by_part[part]] == list(
        range(1000)
    )


@pytest.mark.parametrize("seqs", [[], [3, 1, 2]])
def test_split_into_one_range_returns_all_rows(spark, seqs):
    (range_df,) = split_into_ranges(create_df(spark, "seq bigint", zip(seqs)), "seq", 1)
    assert collect_multiset(range_df) == Counter(zip(seqs))


def test_split_ranges_are_consecutive_and_complete(spark):
    seqs = [-(2**63), *range(100), 2**62 + 1, 2**63 - 1]
    range_dfs = split_into_ranges(create_df(spark, "seq bigint", zip(seqs)), "seq", 3)
    seqs_by_range = [
        sorted(row.seq for row in range_df.collect()) for range_df in range_dfs
    ]
    assert sum(seqs_by_range, []) == seqs and min(map(len, seqs_by_range)) > 25


def test_folder_feed_stores_messages_in_order(spark, tmp_path):
    topic = FolderFeed(str(tmp_path))
    for first_seq in (0, 50):
        messages_df = create_df(
            spark,
            RAW_MESSAGE_SCHEMA,
            [(seq, "é") for seq in reversed(range(first_seq, first_seq + 50))],
        )
        topic.publish(
            messages_df.repartition(4), [], Progress({"source": {"0": first_seq + 49}})
        )
    files = sorted(tmp_path.glob("batch-*/*.parquet"))
    assert [
        seq for file in files for seq in pq.read_table(file)["seq"].to_pylist()
    ] == list(range(100))
    assert topic.progress(spark).offsets == {"source": {"0": 99}}


def test_uncommitted_append_is_not_visible(spark, tmp_path):
    topic = FolderFeed(str(tmp_path), RAW_MESSAGE_SCHEMA)
    topic.append(create_df(spark, RAW_MESSAGE_SCHEMA, [(1, "published")]))
    create_df(spark, RAW_MESSAGE_SCHEMA, [(2, "draft")]).write.parquet(
        f"{tmp_path}/_draft-interrupted"
    )
    assert collect_multiset(topic.read(spark), "value") == Counter([("published",)])


def test_kafka_reader_starts_at_earliest_or_resumes_after_stored_offsets():
    topic = KafkaFeed("broker:9092", "changes", {"maxOffsetsPerTrigger": "10"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "changes",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    resume_options = topic.reader_options(Progress({"changes": {"0": 4, "1": 9}}))
    assert json.loads(resume_options["startingOffsets"]) == {
        "changes": {"0": 5, "1": 10}
    }
    new_partition_options = topic.reader_options(
        Progress({"changes": {"1": 9}}), partitions=range(3)
    )
    assert json.loads(new_partition_options["assign"]) == {"changes": [0, 1, 2]}
    assert json.loads(new_partition_options["startingOffsets"]) == {
        "changes": {"0": -2, "1": 10, "2": -2}
    }


def test_null_key_messages_keep_their_partition_and_spread_across_tasks(spark):
    messages_df = create_df(
        spark,
        f"key string, partition int, {RAW_MESSAGE_SCHEMA}",
        [(None, seq % 16, seq, f"{seq:03d}") for seq in range(160)],
    )
    with setting(spark, "spark.sql.adaptive.enabled", False):
        kafka_rows = (
            to_kafka(messages_df, ["key"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert {row.key for row in kafka_rows} == {None} and len(
        {row.task for row in kafka_rows}
    ) > 3
    assert [int(row.value) for row in kafka_rows if row.partition == 5] == list(
        range(5, 160, 16)
    )


def test_kafka_rows_are_keyed_ordered_and_utf8(spark):
    messages_df = create_df(
        spark,
        f"owner_id bigint, {RAW_MESSAGE_SCHEMA}",
        [(seq % 3, seq, f"검{seq:03d}") for seq in reversed(range(60))],
    )
    kafka_df = to_kafka(messages_df.repartition(4), ["owner_id"])
    values_by_key = [
        [row.value.decode() for row in kafka_df.collect() if row.key == key]
        for key in (b"0", b"1", b"2")
    ]
    assert values_by_key == [
        [f"검{seq:03d}" for seq in range(first_seq, 60, 3)] for first_seq in range(3)
    ]

    broker_metadata = {
        "partition": lit(2),
        "offset": lit(7),
        "timestamp": timestamp_millis(lit(1500)),
    }
    assert (2, 7, "0", "검000", at(1500)) in collect_multiset(
        from_kafka(kafka_df.withColumns(broker_metadata))
    )
