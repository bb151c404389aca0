"""Tests for operators against hand-computed results. The malformed records are synthetic."""

import json
from collections import Counter

import pytest

from pastward.operators import envelopes, events, lookups, variants
from pastward.operators.wire import decode
from pastward.plans.datasets import ASSETS
from tests.support import (
    EVENT_SCHEMA,
    HISTORY,
    RAW_MESSAGE_SCHEMA,
    at,
    collect_multiset,
    make_envelope,
    create_df,
    message,
    numbered,
    version,
)


@pytest.mark.parametrize("tail", [",{}]", ",0]x", ",0]", "]", " {}", ",", ",0"])
def test_trailing_content_is_rejected_as_bad_json(spark, tail):
    def collect_reject_reasons(parse, payload):
        return collect_multiset(
            parse(
                create_df(
                    spark,
                    RAW_MESSAGE_SCHEMA,
                    [(1, payload + tail), (2, f" {payload}\n")],
                ),
                ASSETS,
            ),
            "seq",
            "reject_reason",
        )

    expected = Counter([(1, "bad_json"), (2, None)])
    assert (
        collect_reject_reasons(
            envelopes.read_envelopes, make_envelope("c", 1, 7, "A", 10)
        )
        == expected
    )
    assert collect_reject_reasons(decode, message("c", 1, 7, "A", 10)) == expected


def test_id_must_fit_int64_in_any_notation(spark):
    id_literals = [
        "9.223372036854775808e18",
        "9223372036854775808",
        "-9.223372036854775808e18",
        "1e3",
        "9223372036854775807",
    ]
    payloads = [
        make_envelope("c", "ID", 7, "A", 10).replace('"ID"', literal)
        for literal in id_literals
    ]
    parsed = envelopes.read_envelopes(
        create_df(spark, RAW_MESSAGE_SCHEMA, enumerate(payloads)), ASSETS
    )
    expected = [
        (0, None, "bad_id"),
        (1, None, "bad_id"),
        (2, -(2**63), None),
        (3, 1000, None),
        (4, 2**63 - 1, None),
    ]
    assert collect_multiset(parsed, "seq", "id", "reject_reason") == Counter(expected)


def test_capture_lag_requires_two_positive_integer_timestamps(spark):
    timestamps = [
        (5000, 3000),
        (5000, 6000),
        (5000, 0),
        (0, 3000),
        ("5000", 3000),
        (5000, 3000.5),
        (5000, None),
    ]
    payloads = [
        json.dumps({"ts_ms": capture_ms, "source": {"ts_ms": commit_ms}})
        for capture_ms, commit_ms in timestamps
    ]
    messages = create_df(
        spark,
        RAW_MESSAGE_SCHEMA,
        enumerate([*payloads, '{"ts_ms":5000}', payloads[0][:-1], None]),
    )
    assert collect_multiset(envelopes.compute_capture_lags(messages)) == Counter(
        [(5000, 2000), (5000, -1000)]
    )


def test_as_of_is_start_inclusive_and_end_exclusive(spark):
    rows = [
        version(1, 1, 10, "ends", 20),
        version(1, 1, 20, "starts", None),
        version(2, 2, 21, "later", None),
        version(3, 3, 30, "inverted", 5),
        version(4, 4, 5, "spans", 25),
    ]
    assert collect_multiset(
        lookups.as_of(create_df(spark, HISTORY, rows), at(20)), "asset_info"
    ) == Counter([("starts",), ("spans",)])


def test_business_time_versions_start_at_registration_time(spark):
    change_log = numbered(
        [
            ("c", 1, 7, "A", 9000, at(1000)),
            ("u", 1, 7, "B", 9500, at(4000)),
            ("u", 1, 7, "C", 9700, None),
            ("d", 1, 7, None, 9900, None),
        ]
    )
    history = variants.build_business_time_history(
        create_df(spark, f"{EVENT_SCHEMA}, registered_at timestamp_ntz", change_log),
        ASSETS,
        "registered_at",
    )
    assert collect_multiset(history) == Counter(
        [
            version(1, 7, 1000, "A", 4000),
            version(1, 7, 4000, "B", 9700, "u"),
            version(1, 7, 9700, "C", 9900, "u"),
        ]
    )


def test_transfer_closes_previous_owner_version(spark):
    before, after = (
        {"id": 1, "owner_id": owner_id, "asset_info": "A"} for owner_id in (7, 8)
    )
    transfer_payload = json.dumps(
        {"op": "u", "ts_ms": 20, "before": before, "after": after}
    )
    parsed = envelopes.read_envelopes(
        create_df(
            spark,
            RAW_MESSAGE_SCHEMA,
            [(1, make_envelope("c", 1, 7, "A", 10)), (2, transfer_payload)],
        ),
        ASSETS,
        with_before=True,
    )
    history = variants.build_transfer_aware_history(envelopes.accepted(parsed), ASSETS)
    assert collect_multiset(history) == Counter(
        [version(1, 7, 10, "A", 20), version(1, 8, 20, "A", None, "u")]
    )


IMAGE_TYPE = "struct<a: int, b: int>"
WALLET_CHANGE_SCHEMA = f"seq bigint, op string, owner_id bigint, ts_ms bigint, before {IMAGE_TYPE}, after {IMAGE_TYPE}"


def test_before_image_mismatch_reports_differing_fields(spark):
    change_log = [
        (1, "c", 7, 10, None, {"a": 1, "b": 1}),
        (3, "u", 7, 20, {"a": 1, "b": 1}, {"a": 2, "b": 1}),
        (2, "u", 7, 30, {"a": 2, "b": None}, {"a": 3, "b": 3}),
        (4, "u", 7, 30, {"a": 2, "b": None}, {"a": 3, "b": 3}),
        (5, "u", 8, 40, {"a": 9, "b": 9}, {"a": 9, "b": 9}),
    ]
    assert collect_multiset(
        events.find_before_image_mismatches(
            create_df(spark, WALLET_CHANGE_SCHEMA, change_log), ("owner_id",)
        )
    ) == Counter([(2, 7, 3, "b")])


def test_untracked_columns_are_overwritten_in_place(spark):
    change_log = numbered(
        [
            ("c", 1, 7, "A", 10),
            ("u", 2, 7, "A", 20),
            ("u", 2, 7, "B", 30),
            ("d", 2, 7, None, 40),
            ("c", 3, 7, "B", 50),
        ]
    )
    history = variants.build_tracked_history(
        create_df(spark, EVENT_SCHEMA, change_log), ASSETS, ["asset_info"]
    )
    expected = [
        (1, *version(2, 7, 10, "A", 30)[:-1]),
        (3, *version(2, 7, 30, "B", 40)[:-1]),
        (5, *version(3, 7, 50, "B", None)[:-1]),
    ]
    assert collect_multiset(history) == Counter(expected)


def test_backdated_change_restates_only_facts_between_business_and_capture_time(spark):
    change_log = numbered(
        [("c", 1, 7, "A", 1000, None), ("u", 1, 7, "B", 9000, at(4000))]
    )
    changes = create_df(
        spark, f"{EVENT_SCHEMA}, registered_at timestamp_ntz", change_log
    )
    facts = create_df(
        spark,
        "owner_id bigint, asked timestamp_ntz",
        [(7, at(ms)) for ms in (3999, 4000, 8999, 9000)],
    )
    restated = lookups.find_restated_facts(
        facts, "asked", changes, ASSETS, "registered_at"
    )
    actual = collect_multiset(
        restated, "asked", "captured.asset_info", "registered.asset_info"
    )
    assert actual == Counter([(at(4000), "A", "B"), (at(8999), "A", "B")])
