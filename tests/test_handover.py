"""Tests that a chunked snapshot hands over to the change log without loss or duplicates under concurrent writes."""

import random
import uuid
from collections import Counter

import pytest

from pastward.jobs.handover import Chunking, DatabaseSource, LogLagError, hand_over
from pastward.plans.datasets import ASSETS
from pastward.sources.databases import JdbcTable
from tests.support import EVENT_SCHEMA, InjectedFailure, collect_multiset, create_df

SOURCE_SCHEMA = "id bigint, owner_id bigint, asset_info string"


class ConcurrentlyUpdatedTable:
    """Fake source table that applies a change before each row is read, so no read is a consistent snapshot."""

    def __init__(self, on_read):
        self.rows = {row_id: (7, "first") for row_id in range(-10, 20)}
        self.log, self.states, self.reads = [], {0: dict(self.rows)}, []
        self._luck = random.Random(5)
        self._on_read = on_read

    def change(self):
        seq = 2 * len(self.log) + 2
        op = self._luck.choice("cuud")
        row_id = self._luck.randrange(-12, 24)
        values = (self._luck.randrange(3), None if op == "d" else f"{seq}" * 200)
        self.rows = {
            key: row
            for key, row in (self.rows | {row_id: values}).items()
            if row[1] is not None
        }
        self.log.append((seq, op, row_id, *values, seq))
        self.states[seq] = self.rows

    def position(self, spark):
        return 2 * len(self.log)

    def read_chunk(self, spark, chunk_index, condition):
        self.reads.append(chunk_index)
        self._on_read(self.reads)
        scanned_rows = []
        for row_id in range(-12, 24):
            self.change()
            scanned_rows += (
                [(row_id, *self.rows[row_id])] if row_id in self.rows else []
            )
        return create_df(spark, SOURCE_SCHEMA, scanned_rows).filter(condition)


@pytest.mark.parametrize("chunking", [Chunking(3), Chunking(bounds=[10, 0])])
def test_chunks_are_consistent_at_handover_and_restart_rereads_only_failed_chunk(
    box, fail_next_commit, chunking
):
    staging = box.table("staging").path
    log = box.feed("log", EVENT_SCHEMA)
    source = ConcurrentlyUpdatedTable(
        lambda reads: reads == [0, 1] and fail_next_commit(staging)
    )
    log.create(box.spark)

    def run_handover(chunk_config=chunking):
        paths = {"staging": staging, "target": box.table("feed").path}
        return hand_over(
            box.spark,
            source=source,
            log=log,
            spec=ASSETS,
            chunking=chunk_config,
            **paths,
        )

    for expected_error in (InjectedFailure, LogLagError):
        with pytest.raises(expected_error):
            run_handover()
    box.deliver(log, source.log)
    run_handover()
    for _ in range(5):
        source.change()
    box.deliver(log, source.log[-5:])
    feed_rows = sorted(
        run_handover().read().collect(),
        key=lambda row: (row.phase == "log", row.position),
    )
    assert source.reads == [0, 1, 1, 2]

    def get_chunk_index(row_id):
        return (row_id >= 0) + (row_id >= 10) if chunking.bounds else row_id % 3

    handover_seqs = {row.chunk: row.handover_seq for row in feed_rows}
    handover_states = {
        chunk: source.states[seq] for chunk, seq in handover_seqs.items()
    }
    expected_snapshot = [
        (i, *row)
        for chunk, rows in handover_states.items()
        for i, row in rows.items()
        if get_chunk_index(i) == chunk
    ]
    expected_log_seqs = [
        event[0]
        for event in source.log
        if event[0] > handover_seqs[get_chunk_index(event[2])]
    ]
    assert [
        (row.id, row.owner_id, row.asset_info)
        for row in feed_rows
        if row.phase == "snapshot"
    ] == sorted(expected_snapshot)
    assert [
        row.position for row in feed_rows if row.phase == "log"
    ] == expected_log_seqs
    final_state = {row.id: (row.owner_id, row.asset_info) for row in feed_rows}
    assert {
        row_id: row for row_id, row in final_state.items() if row[1] is not None
    } == source.rows
    with pytest.raises(ValueError, match="other chunks"):
        run_handover(Chunking(2))


def test_reads_chunks_and_log_positions_over_jdbc(box):
    table = JdbcTable(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "asset",
        split_by="id",
        connections=2,
    )
    table.execute(
        box.spark,
        "CREATE TABLE asset (id INT, owner_id BIGINT, asset_info VARCHAR(9))",
        "INSERT INTO asset VALUES (-1, 7, 'A'), (2, 7, 'B'), (3, 8, 'C')",
    )
    box.deliver(
        log := box.feed("log", EVENT_SCHEMA),
        [(3, "u", 2, 7, "B", 10), (4, "d", 3, 8, None, 20)],
    )
    inputs = {
        "source": DatabaseSource(table, "SELECT COUNT(*) AS seq FROM asset"),
        "log": log,
        "chunking": Chunking(2),
    }
    feed = hand_over(
        box.spark,
        spec=ASSETS,
        staging=f"{box.folder}/staging",
        target=f"{box.folder}/feed",
        **inputs,
    )
    assert collect_multiset(
        feed.read(), "position", "chunk", "handover_seq", "op"
    ) == Counter([(-1, 1, 3, "r"), (2, 0, 3, "r"), (3, 1, 3, "r"), (4, 1, 3, "d")])
