"""Test that the bitemporal history contains exactly the versions known at some point in the change log."""

import random
from collections import Counter

import pytest

from pastward.operators.bitemporal import bitemporal_history
from pastward.plans.datasets import ASSETS, SCHEMAS
from tests.support import at, collect_multiset, create_df, is_usable, random_events


def business_time(event):
    return event[6] if event[1] != "d" and event[6] else at(event[5])


def expected_bitemporal_history(events):
    """Re-sort the owner's timeline after each event and record a new version whenever a successor changes."""
    rows, successors, timelines = [], {}, {}
    for event in events:
        timeline = timelines[event[3]] = sorted(
            [*timelines.get(event[3], []), event], key=business_time
        )
        for entry, successor in zip(timeline, [*timeline[1:], None]):
            previous_successor, row = successors.get(entry, ("new", None))
            if successor != previous_successor:
                if row:
                    row[2] = event[0]
                row = [
                    entry[0],
                    event[0],
                    None,
                    business_time(entry),
                    successor and business_time(successor),
                ]
                successors[entry] = successor, row
                rows += [row] if entry[1] != "d" else []
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("order", ["random", "backwards"])
def test_history_matches_replay_of_every_log_prefix(slicing_spark, order):
    rng = random.Random(1)
    registered_at_fns = {
        "random": lambda _: rng.choice([None, at(rng.randrange(300))]),
        "backwards": lambda seq: at(5000 - seq),
    }
    events = [
        (*event, registered_at_fns[order](event[0]))
        for event in random_events(700, seed=1, span_ms=300)
    ]
    history_df = bitemporal_history(
        create_df(slicing_spark, SCHEMAS["asset_changes"], events),
        ASSETS,
        "registered_at",
    )
    actual = collect_multiset(
        history_df,
        "event_seq",
        "known_from_seq",
        "known_to_seq",
        "valid_from",
        "valid_to",
    )
    assert actual == expected_bitemporal_history(
        [event for event in events if is_usable(event[:6])]
    )
