"""Tests for parsing CDC envelopes. The malformed payloads are synthetic."""

import json
from collections import Counter

import pytest

from pastward.operators import envelopes
from pastward.plans.datasets import ASSETS
from tests.support import RAW_MESSAGE_SCHEMA, collect_multiset, create_df

IMAGE = {"id": 7, "owner_id": 3, "asset_info": "bow"}
EVENT = ("c", 7, 3, "bow", 50)


def create(**overrides):
    return json.dumps({"op": "c", "ts_ms": 50, "after": IMAGE} | overrides)


def create_with(**columns):
    return create(after=IMAGE | columns)


def without_key(mapping, excluded_key):
    return {key: value for key, value in mapping.items() if key != excluded_key}


ACCEPTED = {
    "create": (create(), EVENT),
    "update takes the after image": (
        create(op="u", before=IMAGE | {"asset_info": "old"}),
        ("u", 7, 3, "bow", 50),
    ),
    "delete takes the keys of the before image": (
        create(op="d", before=IMAGE | {"id": 8}),
        ("d", 8, 3, None, 50),
    ),
    "delete needs no attribute": (
        create(op="d", before=without_key(IMAGE, "asset_info")),
        ("d", 7, 3, None, 50),
    ),
    "snapshot read": (create(op="r"), ("r", 7, 3, "bow", 50)),
    "upper-case delete is no delete": (create(op="D"), ("D", 7, 3, "bow", 50)),
    "extra members and a bad unused image": (
        create(before=[1], transaction=None),
        EVENT,
    ),
    "own source": (create(source={"db": "testdb", "table": "asset"}), EVENT),
    "source that names nothing": (create(source={"db": 5, "table": None}), EVENT),
    "white space": (f" \n{create()}\t", EVENT),
    "digit string": (create_with(id="7"), EVENT),
    "fraction": (create_with(id=7.9), EVENT),
    "negative fraction": (create_with(id=-1.9), ("c", -1, 3, "bow", 50)),
    "boolean": (create_with(id=True), ("c", 1, 3, "bow", 50)),
    "largest id": (create_with(id=2**63 - 1), ("c", 2**63 - 1, 3, "bow", 50)),
    "null attribute": (create_with(asset_info=None), ("c", 7, 3, None, 50)),
    "object attribute": (
        create_with(asset_info={"a": [1, None]}),
        ("c", 7, 3, '{"a":[1,null]}', 50),
    ),
}

REJECTED = {
    "null": (None, "bad_json"),
    "cut off": ('{"op":"c",', "bad_json"),
    "trailing text": (create() + "x", "bad_json"),
    "two objects": (f"{create()},{create()}", "bad_json"),
    "array": (f"[{create()}]", "bad_json"),
    "heartbeat": ('{"ts_ms": 50}', "bad_op"),
    "numeric op": (create(op=1), "bad_op"),
    "null time": (create(ts_ms=None), "bad_ts_ms"),
    "null image": (create(after=None), "bad_image"),
    "delete without before": (create(op="d"), "bad_image"),
    "word as id": (create_with(id="x"), "bad_id"),
    "fraction in a string": (create_with(id="1.5"), "bad_id"),
    "id beyond 64 bits": (create_with(id=2**63), "bad_id"),
    "missing owner": (create(after=without_key(IMAGE, "owner_id")), "bad_owner_id"),
    "missing attribute": (
        create(after=without_key(IMAGE, "asset_info")),
        "no_asset_info",
    ),
}

SKIPPED = {
    "other database": create(source={"db": "stagedb", "table": "asset"}),
    "other case": create(source={"db": "testdb", "table": "Asset"}),
    "bad envelope of another table": create(op=None, source={"table": "mail"}),
}


def feed(spark, *payloads):
    return create_df(spark, RAW_MESSAGE_SCHEMA, enumerate(payloads))


@pytest.fixture(scope="module")
def read(spark):
    payloads = [text for text, _ in (*ACCEPTED.values(), *REJECTED.values())] + list(
        SKIPPED.values()
    )
    return {
        row.value: row
        for row in envelopes.read_envelopes(feed(spark, *payloads), ASSETS).collect()
    }


@pytest.mark.parametrize(("text", "event"), ACCEPTED.values(), ids=ACCEPTED)
def test_accepts_valid_envelopes(read, text, event):
    assert (read[text].outcome, read[text].reject_reason) == ("accepted", None)
    assert tuple(read[text][name] for name in ASSETS.content) == event


@pytest.mark.parametrize(("text", "reason"), REJECTED.values(), ids=REJECTED)
def test_rejects_malformed_envelopes(read, text, reason):
    assert (read[text].outcome, read[text].reject_reason) == ("rejected", reason)


@pytest.mark.parametrize("text", SKIPPED.values(), ids=SKIPPED)
def test_skips_other_tables(read, text):
    assert (read[text].outcome, read[text].reject_reason) == ("skipped", None)


def test_column_names_come_from_the_spec(spark):
    spec = ASSETS.renamed({"owner_id": "user_id", "asset_info": "account"})
    events_df = envelopes.normalize(
        feed(spark, create(after={"id": 7, "user_id": 3, "account": "bow"}), create()),
        spec,
    )
    assert events_df.columns == ["seq", "op", "id", "user_id", "account", "ts_ms"]
    assert collect_multiset(events_df) == Counter([(0, *EVENT)])


def test_repair_unwraps_payload_and_renames_fields_preferring_current_names(spark):
    payloads = [
        f'{{"payload": {create()}}}',
        create(after={"id": 7, "user_id": 3, "account": "bow"}),
        create(after={"id": 7, "owner_id": None, "user_id": 3, "account": "bow"}),
        f'{{"payload": {create(source={"table": "mail"})}}}',
    ]
    repaired_df = envelopes.accepted(
        envelopes.read_envelopes(feed(spark, *payloads), ASSETS, repair=True)
    )
    assert collect_multiset(repaired_df, "seq", *ASSETS.content) == Counter(
        [(0, *EVENT), (1, *EVENT)]
    )


def test_schema_drift_counts_each_envelope_once_across_both_images(spark):
    payloads = [
        create(),
        create(before={"grade": 1}, after={"grade": 2.5}),
        create(after={"grade": None}),
    ]
    drift_df = envelopes.detect_schema_drift(feed(spark, *payloads)).filter(
        "member = 'grade'"
    )
    assert collect_multiset(drift_df) == Counter(
        [
            ("unknown", "unknown", "grade", "number", 1, 1, 1),
            ("unknown", "unknown", "grade", "null", 1, 2, 2),
        ]
    )


def test_detect_lost_changes_ignores_redeliveries_and_orders_by_capture_time(spark):
    def make_update(ts_ms, old_info, new_info):
        return create(
            op="u",
            ts_ms=ts_ms,
            before=IMAGE | {"asset_info": old_info},
            after=IMAGE | {"asset_info": new_info},
        )

    payloads = [
        create(),
        make_update(70, "axe", "orb"),
        *[make_update(60, "bow", "axe")] * 2,
        make_update(80, "?", "x"),
    ]
    lost_changes_df = envelopes.detect_lost_changes(
        feed(spark, *payloads), ASSETS, {"asset_info": "info_differs"}
    )
    assert collect_multiset(lost_changes_df) == Counter([(4, 7, 1, "info_differs")])
