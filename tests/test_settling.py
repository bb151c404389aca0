"""Streaming as-of joins stay exact while scanning the change log only from its compaction frontier onward."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from pastward.plans.datasets import ASSETS, PROBES
from pastward.streaming.facts import start_live_as_of
from pastward.streaming.settling import SettlingLog
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    at,
    create_df,
    numbered,
    sum_scan_metric,
)

WEEK_MS = 7 * 86_400_000
PROBE_SCHEMA = "probe_id bigint, owner_id bigint, probe_ts timestamp_ntz"


def _expected_last_values(events, probes):
    """Return the owner's latest value as of each probe's timestamp, using a brute-force scan of all events."""
    expected = Counter()
    for probe_id, owner_id, probe_ts in probes:
        prior_events = [
            (ts_ms, seq, info)
            for seq, _, _, key, info, ts_ms in events
            if key == owner_id and at(ts_ms) <= probe_ts
        ]
        expected[probe_id, max(prior_events)[2] if prior_events else None] += 1
    return expected


def test_as_of_join_is_exact_for_late_events_and_old_facts_after_failure(
    box, fail_next_commit
):
    probes = box.feed("probes", PROBE_SCHEMA)
    changes = box.feed("changes", EVENT_SCHEMA)
    inputs = {
        "facts": probes,
        "changes": changes,
        "history": create_df(box.spark, HISTORY, []),
    }
    run_job = box.job(
        start_live_as_of, "target", "log", columns=PROBES, spec=ASSETS, **inputs
    )
    rng, events, probe_rows = random.Random(3), [], []

    def random_ts_ms(week):
        return rng.choice(
            [week, week, week, rng.randrange(week + 3)]
        ) * WEEK_MS + rng.choice([-1, 0, 5, 9])

    for week in (3, 8, 8):
        values = [
            rng.choice([None, f"{len(events)}-{i}", f"{len(events)}+{i}"])
            for i in range(60)
        ]
        batch = [
            ("u" if info else "d", 1, rng.randrange(40), info, random_ts_ms(week))
            for info in values
        ]
        events += numbered(batch, len(events) + 1)
        probe_rows += numbered(
            [(rng.randrange(42), at(random_ts_ms(week))) for _ in range(120)],
            len(probe_rows) + 1,
        )
        box.deliver(changes, events[-60:])
        box.deliver(probes, probe_rows[-120:])
        if len(events) == 120:
            fail_next_commit(f"{box.folder}/log/settled")
            with pytest.raises(StreamingQueryException):
                run_job()
        run_job()
        assert box.rows("target", "probe_id", "asset_info") == _expected_last_values(
            events, probe_rows
        )


def test_recent_facts_for_all_owners_scan_only_weeks_since_frontier(box):
    num_owners, num_weeks = 2000, 40
    events_df = box.spark.range(num_owners * num_weeks).selectExpr(
        "0 AS partition",
        "id AS seq",
        "'u' AS op",
        "id",
        f"id % {num_owners} AS owner_id",
        "'A' AS asset_info",
        f"(id DIV {num_owners}) * {WEEK_MS} AS ts_ms",
    )
    events_df = events_df.filter(f"owner_id % 2 = 0 OR ts_ms < {20 * WEEK_MS}")
    now_ms = num_weeks * WEEK_MS
    log = SettlingLog(box.spark, f"{box.folder}/log", ASSETS)
    backlog_df = events_df.filter(f"ts_ms < {now_ms - WEEK_MS}")
    recent_df = events_df.filter(f"ts_ms >= {now_ms - WEEK_MS}")
    for batch_df in (backlog_df, recent_df):
        log.append(batch_df, box.feed("changes", EVENT_SCHEMA))
    facts_df = box.spark.range(num_owners).selectExpr(
        "id AS owner_id", f"TIMESTAMP_NTZ '{at(now_ms)}' AS probe_ts"
    )
    matched_df = log.events_for(facts_df, "probe_ts", (now_ms - 1, now_ms + 1))
    last_week_by_owner = {
        row.owner_id: row.ts_ms // WEEK_MS for row in matched_df.collect()
    }
    assert last_week_by_owner == {
        owner_id: 19 if owner_id % 2 else num_weeks - 1
        for owner_id in range(num_owners)
    }
    assert 0 < sum_scan_metric(matched_df, "numOutputRows") <= 2 * num_owners
