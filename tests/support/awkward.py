"""Generators for small, random edge-case tables that satisfy only the invariants of the real tables.

The tables contain ties, nulls, duplicate rows, hot keys, extreme values and near-identical IDs. All data,
including the corrupted payloads, is synthetic.
"""

from random import Random

from tests.support.rows import (
    EPOCH,
    START_SECONDS,
    at,
    change,
    compact_json,
    make_document,
    make_envelope,
    message,
    sample,
)
from wakeline.functions.histogram import BUCKETS

IDS = ["hot"] * 12 + [
    "a",
    "A",
    "a ",
    " a",
    "",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{DRAGON}",
    "ｚ",
    'q"\\',
]
IDS += [f"player-{number}" for number in range(14)]
NAMES = ["", "ann", "ann ", "Ann", "zoë", "\N{DRAGON}", 'the "best"']
LEVELS = [0, 1, 1, 7, 100, 101, -1, 2**31 - 1]
SCORES = [0, 0, 5, 5, -3, 2**53 + 1, 2**63 - 1, 2**63 - 2, -(2**63)]
OPERATIONS = ["insert", "update", "update", "update", "replace", "delete"]
ERRORS = [None] * 5 + ["timeout", "Timeout", ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    players = _generate_players(rng)
    log_tables = {
        "capture_attempts": _generate_capture_attempts(rng),
        "topic_messages": _generate_topic_messages(rng),
        "offset_commits": _generate_offset_commits(rng),
        "staged_records": _generate_staged_records(rng),
        "batch_writes": _generate_batch_writes(rng),
        "metric_samples": _generate_metric_samples(rng),
    }
    resume_tokens = [
        dict(
            save_no=number,
            saved_at=at(event),
            cluster_t=START_SECONDS + event,
            cluster_i=1,
            event_id=f"e{event:04d}",
        )
        for number, event in ((1, 110), (2, 90))
    ]
    return {
        **{name: _add_duplicates(rng, rows) for name, rows in log_tables.items()},
        "change_events": _generate_change_events(rng),
        "resume_tokens": resume_tokens,
        "players": players,
        "source_players": _generate_source_players(rng, players),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random):
    """Return a random timestamp, usually on or near a tick, period, hour or day boundary."""
    boundary = rng.choice(
        [
            0,
            5,
            60,
            300,
            600,
            1800,
            3600,
            5400,
            -7200,
            79_200,
            -4 * 86_400 - 7200,
            -9 * 86_400,
        ]
    )
    return at(boundary + rng.choice([0, 0, 0, 1, 0.5, 0.000001, -0.000001]))


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.15 else value


def _generate_players(rng: Random) -> list[dict]:
    return [
        {
            "id": player_id,
            "username": _maybe_null(rng, rng.choice(NAMES)),
            "level": _maybe_null(rng, rng.choice(LEVELS)),
            "score": _maybe_null(rng, rng.choice(SCORES)),
            "cdc_operation": _maybe_null(
                rng, rng.choice([*OPERATIONS, "delete", "drop"])
            ),
            **{
                name: _maybe_null(rng, _random_timestamp(rng))
                for name in ("created_at", "updated_at", "cdc_timestamp")
            },
        }
        for player_id in [
            *dict.fromkeys(IDS),
            *(f"idle-{number}" for number in range(400)),
        ]
        if rng.random() < 0.8
    ]


def _generate_source_players(rng: Random, players: list[dict]) -> list[dict]:
    source_rows = [
        row | rng.choice([{}, {}, {}, {"score": 77}, {"updated_at": None, "level": 3}])
        for row in players
    ]
    return [row for row in source_rows if rng.random() < 0.9] + [
        players[0] | {"id": "only in the source"}
    ]


def _generate_staged_records(rng: Random) -> list[dict]:
    def generate_player_fields() -> dict:
        if rng.random() < 0.25:
            return dict(username="", level=0, score=0, created_at=None, updated_at=None)
        timestamps = {
            name: _maybe_null(rng, _random_timestamp(rng))
            for name in ("created_at", "updated_at")
        }
        return dict(
            username=rng.choice(NAMES),
            level=rng.choice(LEVELS),
            score=rng.choice(SCORES),
            **timestamps,
        )

    return [
        {
            "delivery_id": delivery_id,
            "id": rng.choice(IDS),
            **generate_player_fields(),
            "cdc_operation": rng.choice([*OPERATIONS, "DELETE"]),
            "cdc_timestamp": EPOCH if rng.random() < 0.05 else _random_timestamp(rng),
            "ordinal": rng.randrange(2),
            "event_id": f"e{rng.randrange(150)}",
            "partition_id": rng.choice([0, 0, 0, 1, 2, -1]),
            "msg_offset": 2**31 - 40 + rng.randrange(80),
            "received_at": _random_timestamp(rng),
            "worker_id": rng.choice([0, 0, 1, 2, 2**40]),
            "batch_id": _maybe_null(rng, rng.choice([7, rng.randrange(-5, 60)])),
        }
        for delivery_id in [-(2**63), 2**63 - 1, *range(-70, 250)]
    ]


def _generate_batch_writes(rng: Random) -> list[dict]:
    latencies = [
        None,
        0,
        -5,
        1,
        5000,
        5001,
        500_000,
        1_000_000,
        10_000_000,
        60_000_000,
        300_000_001,
    ]
    return [
        dict(
            batch_id=batch_id,
            worker_id=rng.randrange(3),
            started_at=_random_timestamp(rng),
            latency_us=rng.choice(latencies),
            error_code=rng.choice(ERRORS),
        )
        for batch_id in range(-3, 70)
        if rng.random() < 0.9
    ]


def _generate_offset_commits(rng: Random) -> list[dict]:
    return [
        dict(
            consumer_group=rng.choice(["apply", "apply", "archive", "Apply"]),
            partition_id=rng.choice([0, 0, 1, 9]),
            msg_offset=2**31 - 40 + rng.randrange(70),
            committed_at=_random_timestamp(rng),
        )
        for _ in range(50)
    ]


def _generate_capture_attempts(rng: Random) -> list[dict]:
    return [
        dict(
            call_id=call_id,
            attempt_no=attempt_no,
            call_type=rng.choice(
                ["publish", "publish", "save_token", "save_token", "ping"]
            ),
            event_id=f"e{rng.randrange(40)}",
            attempted_at=at(
                -7210 + min(2 ** (attempt_no - 1), 62) + rng.choice([0, 0, 0.000001])
            ),
            error_code=rng.choice(ERRORS),
        )
        for call_id in range(60)
        for attempt_no in rng.sample(range(1, 8), rng.choice([1, 1, 2, 6]))
    ]


def _generate_edge_case_document(rng: Random, player_id: str) -> dict | None:
    overrides = [{}] * 12 + [
        {"level": "5"},
        {"level": 5.0},
        {"level": 2**31},
        {"level": None},
        {"score": "-007"},
        {"score": 2.5},
        {"_id": ""},
        {"_id": 7},
        {"created_at": "2025-02-30T00:00:00Z"},
        {"created_at": "2025-03-09T08:00:00.1234567+05:30"},
        {"updated_at": ""},
        {"updated_at": 5},
        {
            "Level": 3,
            "tags": ["x", 1],
            "guild": {"rank": 1},
            "banned": False,
            "note": None,
            "rating": 1.5,
        },
    ]
    base_document = make_document(
        player_id, username=rng.choice(NAMES), score=rng.choice(SCORES)
    )
    return rng.choice([base_document | rng.choice(overrides)] * 12 + [None, {}])


def _generate_topic_messages(rng: Random) -> list[dict]:
    overrides = [{}] * 25 + [
        {"id": ""},
        {"id": 6},
        {"operation_type": None},
        {"operation_type": "UPDATE"},
        {
            "operation_type": "drop",
            "document_key": None,
            "full_document": None,
            "namespace": {"database": 1},
        },
        {"cluster_time": None},
        {"cluster_time": {"T": 2**32}},
        {"full_document": "text"},
    ]
    rows = []
    for partition_id, index in rng.sample(
        [(p, index) for p in (0, 1, 2) for index in range(90)], 220
    ):
        player_id = rng.choice(IDS)
        fields = {
            "operation_type": rng.choice(OPERATIONS),
            "full_document": _generate_edge_case_document(rng, player_id),
        }
        envelope = make_envelope(rng.randrange(120), player_id, **fields) | rng.choice(
            overrides
        )
        row = message(
            2**31 - 40 + index,
            envelope,
            partition_id=partition_id,
            published_at=_random_timestamp(rng),
        )
        raw = row["msg_value"]
        corrupted = [
            None,
            b"",
            raw[:-9],
            raw + b" x",
            b"\xff" + raw,
            b'{"id":"x",' + raw[1:],
            b" " + raw + b"\n",
        ]
        rows.append(row | {"msg_value": rng.choice([raw] * 40 + corrupted)})
    return rows


def _generate_change_events(rng: Random) -> list[dict]:
    rows = []
    for number in range(130):
        player_id = rng.choice(IDS)
        document = _generate_edge_case_document(rng, player_id)
        overrides = [{}] * 25 + [
            {"raw_id": f"e{number:04d}"},
            {"raw_id": compact_json({"_data": "other", "$oid": f"e{number:04d}"})},
            {"raw_id": compact_json({"_data": number})},
            {"ns": None},
            {"cluster_time": {"t": None, "i": None}},
            {"cluster_time": {"t": START_SECONDS + 90, "i": 1}},
            {"cluster_time": {"t": -7, "i": 1}},
            {"operation_type": "drop", "document_key": None, "full_document": None},
            {"document_key": '{"_id": 7}'},
            {"document_key": '{"_id":"a","_id":"b"}'},
            *(
                {"full_document": text}
                for text in ("", "null", "[]", '{"_id":"cut', '{"a":1} x', '{\n"a": 1}')
            ),
        ]
        full_document = None if document is None else compact_json(document)
        row = change(
            number,
            player_id,
            operation_type=rng.choice(OPERATIONS),
            full_document=full_document,
        )
        rows.append(row | rng.choice(overrides))
    return rows


def _generate_metric_samples(rng: Random) -> list[dict]:
    metric_names = [
        "capture_events_total",
        "apply_write_errors_total",
        "process_cpu_seconds_total",
        "process_tasks",
    ]
    series = [(name, "") for name in metric_names] + [("apply_write_errors_total", "1")]
    series += [
        ("apply_upsert_latency_seconds_bucket", bound)
        for bound in (*BUCKETS[2:], "1.0")
    ]
    rows, just_before_midnight = [], -7260
    for instance in ("a", "A"):
        for metric, bound in series:
            total = 0.0
            for seconds in sorted(
                rng.sample([*range(0, 100, 5), 2.5, 60.000001, 395, 400, 2000], 14)
            ):
                total = rng.choice([total, total + 3, total + 40, total + 0.25, 1.0])
                value = rng.choice([total] * 20 + [None, float("nan"), float("inf")])
                rows.append(
                    sample(
                        just_before_midnight + seconds,
                        metric,
                        value,
                        instance=instance,
                        le=bound,
                    )
                )
    return rows + [
        sample(seconds / 4, "capture_events_total", float(seconds), job="busy")
        for seconds in range(300)
    ]
