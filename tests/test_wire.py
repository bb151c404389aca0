"""Tests for the change topic's wire format. The malformed messages are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from pastward.operators.wire import decode, decode_or_fail, encode
from pastward.plans.datasets import ASSETS
from tests.support import (
    EVENT_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    collect_multiset,
    create_df,
    message,
    numbered,
)

BAD_MESSAGES = {
    None: "bad_json",
    '{"op":"c"': "bad_json",
    '"c"': "bad_json",
    '{"op":"d","ownerId":1,"ts_ms":2} x': "bad_json",
    '{"op":"d","ownerId":1,"ts_ms":2,"ownerid":1}': "unknown_member",
    '{"op":4,"extra":1}': "unknown_member",
    '{"op":"d","ownerId":"1","ts_ms":2}': "wrong_type",
    '{"op":"d","ownerId":1.0,"ts_ms":2}': "wrong_type",
    '{"op":"d","ownerId":9223372036854775808,"ts_ms":2}': "wrong_type",
    '{"op":"c","assetInfo":5}': "wrong_type",
    '{"op":"d","ownerId":null,"ts_ms":2}': "missing_field",
    "{}": "missing_field",
}


def test_encode_keeps_nulls_with_fixed_field_order_and_minimal_escaping(spark):
    events = create_df(
        spark,
        EVENT_SCHEMA,
        numbered([("d", None, 3, None, 50), ("c", 7, -3, '검"\\\n\x1f/', 50)]),
    )
    assert collect_multiset(events, "seq", encode(ASSETS)) == Counter(
        [
            (1, '{"op":"d","id":null,"ownerId":3,"assetInfo":null,"ts_ms":50}'),
            (
                2,
                r'{"op":"c","id":7,"ownerId":-3,"assetInfo":"검\"\\\n\u001F/","ts_ms":50}',
            ),
        ]
    )


def test_encode_decode_round_trip(spark):
    asset_infos = ["", "null", " a ", "😀" * 300, "é", '{"a":1}', "\x00\t", None]
    events = numbered(
        ("u ", 2**63 - 1, -(2**63), asset_info, 0) for asset_info in asset_infos
    )
    messages = create_df(spark, EVENT_SCHEMA, events).select(
        "seq", encode(ASSETS).alias("value")
    )
    assert collect_multiset(decode_or_fail(messages, ASSETS)) == Counter(events)


def test_decode_ignores_field_order_whitespace_and_missing_optional_fields(spark):
    messages = create_df(
        spark,
        RAW_MESSAGE_SCHEMA,
        [(1, ' { "ts_ms" : 2, "own\\u0065rId": 1, "op": "\\u0064" }\n')],
    )
    assert collect_multiset(decode_or_fail(messages, ASSETS)) == Counter(
        [(1, "d", None, 1, None, 2)]
    )


def test_rejected_messages_have_reject_reason_and_null_event_fields(spark):
    decoded = decode(
        create_df(spark, RAW_MESSAGE_SCHEMA, enumerate(BAD_MESSAGES)), ASSETS
    )
    expected = Counter(
        (payload, reason, None, None, None, None, None)
        for payload, reason in BAD_MESSAGES.items()
    )
    assert (
        collect_multiset(decoded, "value", "reject_reason", *ASSETS.content) == expected
    )


def test_decode_or_fail_error_includes_seq_and_reason(spark):
    messages = create_df(
        spark, RAW_MESSAGE_SCHEMA, [(1, message("c", 1, 1, "a", 1)), (2, "{}")]
    )
    with pytest.raises(
        SparkRuntimeException, match="message 2 cannot be decoded: missing_field"
    ):
        decode_or_fail(messages, ASSETS).collect()


def test_canonical_format_decoding_matches_json_parser(spark):
    number_tokens = [
        "0",
        "-0",
        "007",
        "-12",
        "1.0",
        "1e3",
        '"1"',
        "null",
        "true",
        "9" * 18,
        "9" * 19,
        str(-(2**63)),
        "",
    ]
    string_tokens = [
        '""',
        '"null"',
        '"é😀 $1"',
        r'"a\"b"',
        r'"\u0001"',
        '"\x01"',
        '"\n"',
        f'"{"x" * 5000}"',
        "null",
        "5",
    ]
    format_payload = '{{"op":{},"id":{},"ownerId":{},"assetInfo":{},"ts_ms":5}}'.format
    payloads = [
        format_payload('"c"', number, 1, text)
        for number in number_tokens
        for text in string_tokens
    ]
    payloads += [
        format_payload(text, 1, number, '"A"')
        for number in number_tokens
        for text in string_tokens
    ]
    payloads += [
        format_payload('"c"', 1, 1, '"A"') + suffix
        for suffix in ("\n", "x", "}", format_payload('"d"', 1, 1, '"B"'))
    ]
    payloads += ["", "\x01" * 4, '"c\x011\x011\x01"A\x015']

    def decode_with_prefix(prefix):
        messages = create_df(
            spark,
            RAW_MESSAGE_SCHEMA,
            [(seq, prefix + payload) for seq, payload in enumerate(payloads)],
        )
        return collect_multiset(
            decode(messages, ASSETS), "seq", *ASSETS.content, "reject_reason"
        )

    assert decode_with_prefix("") == decode_with_prefix(" ")
