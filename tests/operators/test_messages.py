"""Tests for message validation. All payloads, valid or malformed, are synthetic."""

import json
from random import Random

from tests.support import reading
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    at,
    compact_json,
    make_document,
    make_envelope,
    create_df,
    message,
)
from wakeline.functions.message_content import CANONICAL_MESSAGE_PATTERN
from wakeline.functions.plain_json import matches_pattern
from wakeline.operators import messages
from wakeline.schemas import TOPIC_MESSAGES

CANONICAL_MESSAGE = compact_json(make_envelope())


def _topic(spark, payloads):
    return create_df(
        spark,
        TOPIC_MESSAGES,
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def _make_envelope_with_document(**fields) -> dict:
    return make_envelope(full_document=make_document(**fields))


def test_reports_first_matching_rejection_reason(spark):
    invalid_utf8 = CANONICAL_MESSAGE.encode().replace(b"ann", b"a\xffn")
    cases = {
        "bad_envelope": [
            *(
                None,
                "",
                "[1]",
                "5",
                CANONICAL_MESSAGE[:-1],
                CANONICAL_MESSAGE + " x",
                CANONICAL_MESSAGE + CANONICAL_MESSAGE,
                invalid_utf8,
            ),
            CANONICAL_MESSAGE.replace('"level":5', '"level":5,"level":5'),
            CANONICAL_MESSAGE.replace('"level":5', '"tag":1,"level":5,"tag":1'),
            make_envelope(id=6, operation_type=""),
            make_envelope(cluster_time=[]),
            *(
                make_envelope(cluster_time={"T": value})
                for value in (-1, 2**32, 1.0, "1")
            ),
        ],
        "missing_event_id": [
            "{}",
            make_envelope(id=""),
            make_envelope(id=None, full_document=7),
        ],
        "missing_operation": [
            make_envelope(operation_type=""),
            make_envelope(operation_type=None, full_document=7),
        ],
        "bad_document": [
            *(make_envelope(full_document=value) for value in ("abc", [], False)),
            *(
                _make_envelope_with_document(level=value)
                for value in ("5", 5.0, True, 2**63)
            ),
            _make_envelope_with_document(_id=7),
            _make_envelope_with_document(level=2**31, username=7),
            make_envelope(operation_type="delete", document_key={"_id": 7}),
        ],
        "level_out_of_range": [
            _make_envelope_with_document(level=2**31),
            _make_envelope_with_document(level=-(2**31) - 1),
        ],
        None: [
            f" \n{CANONICAL_MESSAGE}\t",
            _make_envelope_with_document(level=2**31 - 1),
            make_envelope(operation_type="delete", full_document=7),
        ],
    }
    payloads, reasons = zip(
        *(
            (payload, reason)
            for reason, payloads in cases.items()
            for payload in payloads
        )
    )
    assert_rows_equal(
        messages.validate(_topic(spark, payloads)).select("msg_offset", "reason"),
        enumerate(reasons),
    )


def test_only_row_level_operations_are_routed_as_valid(spark):
    routes = dict.fromkeys(["insert", "update", "replace", "delete"], "valid")
    routes |= dict.fromkeys(["drop", "UPDATE", "update "], "control")
    validated_df = messages.validate(
        _topic(spark, [make_envelope(operation_type=operation) for operation in routes])
    )
    assert_rows_equal(validated_df.select("cdc_operation", "route"), routes.items())


def test_records_use_defaults_and_fall_back_to_document_key_and_event_id(spark):
    cases = [
        (
            _make_envelope_with_document(score=2**63 - 1, username='a "b"\n'),
            ("p", 'a "b"\n', 5, 2**63 - 1),
        ),
        (
            _make_envelope_with_document(
                username=None, level=None, Score=3, score=None
            ),
            ("p", "", 0, 0),
        ),
        (
            _make_envelope_with_document(username="long" * 10_000),
            ("p", "long" * 10_000, 5, 50),
        ),
        (_make_envelope_with_document(_id=""), ("e0001", "ann", 5, 50)),
        (make_envelope(full_document=None), ("p", "", 0, 0)),
        (make_envelope(full_document={}), ("e0001", "", 0, 0)),
        (make_envelope(operation_type="delete"), ("p", "", 0, 0)),
        (
            make_envelope(operation_type="delete", document_key={"username": "gone"}),
            ("e0001", "gone", 0, 0),
        ),
    ]
    records_df = messages.get_valid_records(
        _topic(spark, [payload for payload, _ in cases])
    )
    expected = [(offset, at(1), *values) for offset, (_, values) in enumerate(cases)]
    assert_rows_equal(
        records_df.select(
            "msg_offset", "cdc_timestamp", "id", "username", "level", "score"
        ),
        expected,
    )


def _generate_mutated_messages(rng: Random, count: int) -> list[bytes]:
    """Generate messages in the canonical layout and apply one or two small random mutations to most of them."""
    extra_fields = {
        "tags": ["x", 1.5, None],
        "guild": {"name": "zoë", "rank": -2},
        "banned": False,
    }
    valid_messages = [
        CANONICAL_MESSAGE,
        compact_json(_make_envelope_with_document(**extra_fields)),
        compact_json(make_envelope(operation_type="delete", full_document=None)),
        CANONICAL_MESSAGE.replace(
            compact_json(make_document(score=1)),
            json.dumps(make_document(level=None, username="", **extra_fields)),
        ),
    ]
    fragments = [
        *(bytes([byte]) for byte in b'{}[]",:\\ -.019eEZ\t\n\x00\x7f\xff\xc3'),
        *(
            b"",
            b"null",
            b"delete",
            b"99999999",
            b"999999999999999999",
            b"+05:30",
            b"\\n",
            b"\\u0041",
            "é€".encode(),
        ),
        *(
            b',"level":1',
            b',"_id":"q"',
            b',"rank":1',
            b',"tags":1',
            b',"banned":true',
            b',"new":{}',
            b',"new":[]',
        ),
    ]
    payloads = []
    for _ in range(count):
        payload = rng.choice(valid_messages).encode()
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            delimiter_positions = [
                position for position, byte in enumerate(payload) if byte in b",}]"
            ]
            position = rng.choice(
                [rng.randrange(len(payload)), rng.choice(delimiter_positions)]
            )
            payload = (
                payload[:position]
                + rng.choice(fragments)
                + payload[position + rng.choice([0, 0, 1, 6]) :]
            )
        payloads.append(payload)
    return payloads


def test_fast_path_and_fallback_match_reference_parser_on_mutated_messages(spark):
    payloads = _generate_mutated_messages(Random(0), 20_000)
    validated_df = messages.validate(_topic(spark, payloads).repartition(4))
    is_canonical = matches_pattern(messages.payload(), CANONICAL_MESSAGE_PATTERN).alias(
        "is_usual"
    )
    rows = validated_df.select(
        "msg_offset", "reason", "route", is_canonical, *messages.RECORD_COLUMNS
    ).collect()
    for row in rows:
        payload = payloads[row.msg_offset]
        parsed = reading.parse_strict_object(payload)
        assert row.reason == reading.get_rejection_reason(parsed), payload
        assert row.route == "valid" or not row.is_usual, payload
        if not row.reason:
            assert {
                name: row[name] for name in messages.RECORD_COLUMNS
            } == reading.envelope_to_record(parsed), payload
    routed_df = messages.with_route(_topic(spark, payloads)).select(
        "msg_offset", "reason", "route"
    )
    assert_rows_equal(routed_df, [row[:3] for row in rows])
    assert sum(row.is_usual for row in rows) > 3000
    assert sum(row.route == "valid" and not row.is_usual for row in rows) > 3000
