"""Tests for dead-letter repair and triage, using synthetic corrupted payloads."""

from itertools import product, starmap

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    at,
    compact_json,
    make_document,
    make_envelope,
    create_df,
    message,
)
from wakeline.operators import dead_letters
from wakeline.schemas import TOPIC_MESSAGES


def test_repairs_only_values_coercible_to_integers(spark):
    recoverable = {
        '"7"': 7,
        '"-007"': -7,
        "7.0": 7,
        "70e-1": 7,
        '"\\u0037"': 7,
        "2147483647.00": 2**31 - 1,
    }
    unrecoverable = [
        '" 7"',
        '"+7"',
        '"7.0"',
        '"7\\n"',
        '""',
        '"\N{ARABIC-INDIC DIGIT SEVEN}"',
        '"2147483648"',
    ]
    unrecoverable += ["7.5", "true"]
    expected = recoverable | dict.fromkeys(unrecoverable)
    base_payload = compact_json(make_envelope()).replace(
        '"score":1', '"score":9223372036854775807.0'
    )
    payloads = [
        base_payload.replace('"level":5', f'"level":{literal}') for literal in expected
    ]
    messages_df = create_df(
        spark, TOPIC_MESSAGES, [message(*args) for args in enumerate(payloads)]
    )
    assert_rows_equal(
        dead_letters.repair_numbers(messages_df).select(
            "msg_offset", "recovered", "level", "score"
        ),
        [
            (offset, bool(level), level, level and 2**63 - 1)
            for offset, level in enumerate(expected.values())
        ],
    )


def test_clusters_payloads_by_failure_cause(spark):
    corruptions_by_cause = {
        "no payload": lambda envelope: None,
        "payload is empty": lambda envelope: " ",
        "payload is not UTF-8": lambda envelope: b"\xff"
        + compact_json(envelope).encode(),
        "payload is cut off": lambda envelope: compact_json(envelope)[
            : 40 * envelope["full_document"]["score"]
        ],
        "payload is a JSON array": lambda envelope: compact_json([envelope]),
        "text after the envelope": lambda envelope: compact_json(envelope) + " tail",
        "several envelopes in one payload": lambda envelope: compact_json(envelope) * 2,
        "repeated key": lambda envelope: '{"id":"x",' + compact_json(envelope)[1:],
        "plain text like: error # upstream": lambda envelope: f"error {envelope['id']} upstream",
        "id is absent": lambda envelope: envelope | {"id": None},
        "level is a quoted number": lambda envelope: envelope
        | {"full_document": make_document(level="5")},
        "level is out of range": lambda envelope: envelope
        | {"full_document": make_document(level=2**40)},
    }
    rows = [
        message(
            100 * event_no + cause_index,
            corrupt(make_envelope(event_no, f"p{event_no}")),
        )
        for cause_index, corrupt in enumerate(corruptions_by_cause.values())
        for event_no in (1, 2, 3)
    ]
    clusters_df = dead_letters.cluster_by_cause(
        create_df(spark, TOPIC_MESSAGES, [*rows, *rows, message(0, make_envelope())])
    )
    assert_rows_equal(
        clusters_df.select(
            "cause", "messages", "example_offset", "first_seen", "last_seen"
        ),
        [
            (cause, 3, 100 + cause_index, at(100 + cause_index), at(300 + cause_index))
            for cause_index, cause in enumerate(corruptions_by_cause)
        ],
    )


def test_clusters_plain_text_payloads_by_template_ignoring_names(spark):
    names = ["".join(letters) for letters in product("bdfgklmnpr", "aeiou", "stvz")]
    texts = [
        f"upstream refused request for user {name}"
        for name in (*names[1:], "Ann-Marie Strauß")
    ]
    texts += [f"quota of user {name} is used up" for name in names[:30]] + [
        "gateway timed out"
    ]
    clusters_df = dead_letters.cluster_by_cause(
        create_df(spark, TOPIC_MESSAGES, starmap(message, enumerate(texts)))
    )
    template_counts = {
        "upstream refused request for user #": 200,
        "quota of user # is used up": 30,
        "gateway timed out": 1,
    }
    assert_rows_equal(
        clusters_df.select("cause", "messages"),
        [
            (f"plain text like: {template}", n)
            for template, n in template_counts.items()
        ],
    )
