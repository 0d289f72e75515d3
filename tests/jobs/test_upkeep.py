"""Tests for jobs that process archives, retained topics and scraped metrics. The malformed inputs are synthetic."""

import gzip
import json

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    at,
    compact_json,
    make_document,
    make_envelope,
    create_df,
    message,
    player,
    record,
    sample,
)
from wakeline.jobs import erasure, monitoring, topic_upkeep
from wakeline.jobs.backfill import backfill
from wakeline.schemas import METRIC_SAMPLES, PLAYERS, STAGED_RECORDS, TOPIC_MESSAGES
from wakeline.sinks.versioned import VersionedTable

SECONDS_PER_DAY = 86_400


def _make_archived_event(number: int, player_id: str, **overrides) -> dict:
    return {
        "_id": {"_data": f"e{number}"},
        "operationType": "update",
        "ns": {"db": "game", "coll": "players"},
        "clusterTime": {"T": number, "I": 1},
        "documentKey": {"_id": player_id},
        "fullDocument": make_document(player_id, score=number),
        **overrides,
    }


def test_backfill_routes_every_line_and_rerun_overwrites_table(spark, tmp_path):
    for name in ("archive", "smaller"):
        (tmp_path / name).mkdir()
    parseable_lines = [
        compact_json(_make_archived_event(2, "a")),
        json.dumps(_make_archived_event(1, "a", _id="bare id")),
        compact_json(
            _make_archived_event(3, "b", operationType="delete", fullDocument=None)
        ),
        compact_json(_make_archived_event(4, "c", operationType="drop")),
        compact_json(_make_archived_event(5, "d", fullDocument={"level": "5"})),
    ]
    malformed_lines = [
        compact_json(_make_archived_event(6, "e"))[:-5],
        compact_json(_make_archived_event(7, "e", fullDocument="{}")),
    ]
    (tmp_path / "archive/good.json").write_text("\n\n".join(parseable_lines))
    (tmp_path / "archive/bad.json.gz").write_bytes(
        gzip.compress("\n".join(malformed_lines).encode())
    )
    (tmp_path / "smaller/good.json").write_text(parseable_lines[1])

    tables = backfill(spark, tmp_path / "archive", tmp_path / "output")
    assert_rows_equal(
        tables.players.select("id", "score", "cdc_operation"),
        [("a", 2, "update"), ("b", 0, "delete")],
    )
    assert_rows_equal(
        tables.bad_lines.selectExpr("right(file_name, 11)", "line"),
        [("bad.json.gz", line) for line in malformed_lines],
    )
    assert_rows_equal(
        tables.dead_letters.select("line", "reason"),
        [(parseable_lines[4], "bad_document")],
    )
    assert_rows_equal(
        tables.control_events.select("event_id", "operation_type", "ns_database"),
        [("e4", "drop", "game")],
    )
    assert_rows_equal(
        backfill(spark, tmp_path / "smaller", tmp_path / "output").players.select(
            "id", "score"
        ),
        [("a", 1)],
    )


def test_collect_dead_letters_rerun_adds_only_new_messages(spark, tmp_path):
    rows = [
        message(0, b"\xff\xfe"),
        message(1, None),
        message(2, make_envelope()),
        message(3, b"\xff\xfe"),
    ]
    topic_upkeep.collect_dead_letters(
        create_df(spark, TOPIC_MESSAGES, rows[:2]), tmp_path
    )
    dead_letters_df = topic_upkeep.collect_dead_letters(
        create_df(spark, TOPIC_MESSAGES, rows + rows), tmp_path
    )
    assert_rows_equal(
        dead_letters_df.select("msg_offset", "msg_value"),
        [(0, b"\xff\xfe"), (1, None), (3, b"\xff\xfe")],
    )


def test_unrecovered_and_skipped_messages_are_retained(spark, tmp_path):
    rows = [
        message(offset, make_envelope(full_document=make_document(level=level)))
        for offset, level in enumerate(["7", "x"])
    ]
    recovered_df, quarantine_df = topic_upkeep.redrive_dead_letters(
        create_df(spark, TOPIC_MESSAGES, rows), tmp_path / "redrive"
    )
    assert_rows_equal(recovered_df.select("msg_offset", "level"), [(0, 7)])
    assert_rows_equal(
        quarantine_df.select("msg_offset", "msg_value"), [(1, rows[1]["msg_value"])]
    )

    assert topic_upkeep.apply_in_legacy_mode(
        create_df(spark, TOPIC_MESSAGES, rows), tmp_path / "legacy"
    ).isEmpty()
    assert VersionedTable(spark, tmp_path / "legacy/skipped").read().count() == 2


def test_dashboard_refresh_overwrites_only_requested_period(spark, tmp_path):
    def create_task_samples_df(reading: float):
        return create_df(
            spark,
            METRIC_SAMPLES,
            [
                sample(seconds, "process_tasks", reading)
                for seconds in (-SECONDS_PER_DAY, 0, 600)
            ],
        )

    initial_rows = monitoring.refresh_dashboard(
        create_task_samples_df(1.0), tmp_path
    ).collect()
    refreshed_df = monitoring.refresh_dashboard(
        create_task_samples_df(2.0), tmp_path, since=at(100)
    )
    assert_rows_equal(
        refreshed_df,
        [(*row[:-1], 2.0 if row.tick >= at(100) else 1.0) for row in initial_rows],
    )


def test_rollup_retains_periods_whose_samples_have_expired(spark, tmp_path):
    for days in ((0, 1), (1, 2)):
        samples = [
            sample(day * SECONDS_PER_DAY, "process_tasks", float(days[0]))
            for day in days
        ]
        rollup_df = monitoring.roll_up_metrics(
            create_df(spark, METRIC_SAMPLES, samples), tmp_path
        )
    assert_rows_equal(
        rollup_df.select("period_start", "last_reading"),
        [(at(0), 0.0), (at(SECONDS_PER_DAY), 1.0), (at(2 * SECONDS_PER_DAY), 1.0)],
    )


@pytest.mark.parametrize(
    "job", [monitoring.roll_up_metrics, monitoring.refresh_dashboard]
)
def test_incremental_runs_over_unaligned_windows_match_full_run(spark, tmp_path, job):
    def create_samples_df(start: int, end: int):
        rows = []
        for second in range(start, end, 10):
            rows += [
                sample(second, "capture_events_total", second % 770),
                sample(second, "process_tasks", second),
            ]
            rows += [
                sample(
                    second, "apply_upsert_latency_seconds_bucket", second**2, le="+Inf"
                )
            ]
            rows += [sample(second, "apply_write_errors_total", second)] * (
                second % 900 == 50
            )
        return create_df(spark, METRIC_SAMPLES, rows)

    overlapping = (250, 1010)
    adjacent = (1010, 1340)
    within_one_period = (1330, 1400)
    stale = (100, 700)
    for window in (
        (0, 430),
        overlapping,
        adjacent,
        within_one_period,
        stale,
        (1400, 2000),
    ):
        incremental_df = job(create_samples_df(*window), f"{tmp_path}/sliding")
    assert_rows_equal(
        incremental_df, job(create_samples_df(0, 2000), f"{tmp_path}/whole").collect()
    )


def test_trim_stops_at_first_unconsumed_or_unexpired_message_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        message(offset, "ab", partition_id=partition)
        for partition in range(4)
        for offset in (1, 2, 3)
    ]
    rows[4]["published_at"] = at(100)
    commits = [("apply", partition, at(0), 3) for partition in range(4)]
    commits += [
        ("archive", 0, at(0), 3),
        ("archive", 0, at(1), 1),
        ("archive", 1, at(0), 3),
        ("archive", 2, at(0), 3),
    ]
    commits_df = create_df(
        spark,
        "consumer_group string, partition_id long, committed_at timestamp_ntz, msg_offset long",
        commits,
    )
    report_df = topic_upkeep.trim_topic(
        create_df(spark, TOPIC_MESSAGES, rows + rows[:1]), commits_df, at(100), tmp_path
    )
    expected = [(0, 1, 2, 2, 2, "consumer"), (1, 1, 2, 2, 2, "age")]
    expected += [(2, 3, 6, 0, None, None), (3, 0, 0, 3, 1, "consumer")]
    assert_rows_equal(report_df, expected)
    rerun_report_df = topic_upkeep.trim_topic(
        VersionedTable(spark, tmp_path / "topic").read(), commits_df, at(100), tmp_path
    )
    assert_rows_equal(rerun_report_df, [(row[0], 0, 0, *row[3:]) for row in expected])


def test_erasure_retains_deletes_and_reinserted_players_and_finds_ids_in_malformed_payloads(
    spark, tmp_path
):
    delete_fields = {"cdc_operation": "delete"}
    records = [
        record(1, "zoë"),
        record(2, "zoë", **delete_fields),
        record(3, "back"),
        record(4, "back", **delete_fields),
    ]
    payloads = [
        b'\xff"x"zo\xc3\xab"',
        '"zoë" "old"',
        make_envelope(1, "old", operation_type="drop"),
    ]
    payloads += ['"zoë', '"zoë2"', None, make_envelope(1, "back")]
    input_dfs = create_df(spark, STAGED_RECORDS, records * 2), create_df(
        spark, TOPIC_MESSAGES, map(message, range(9), payloads)
    )
    players_df = create_df(spark, PLAYERS, [player("old", **delete_fields)])
    assert_rows_equal(
        erasure.erase_deleted(*input_dfs, players_df, tmp_path),
        [("zoë", 1, 0, 2, 1), ("old", 0, 0, 2, 0)],
    )

    records_df, topic_df = (
        VersionedTable(spark, tmp_path / name).read() for name in ("records", "topic")
    )
    assert_rows_equal(records_df, input_dfs[0].filter("delivery_id > 1").collect())
    assert_rows_equal(topic_df, input_dfs[1].filter("msg_offset > 2").collect())
    assert_rows_equal(
        erasure.erase_deleted(records_df, topic_df, players_df, tmp_path),
        [("zoë", 0, 0, 0, 1), ("old", 0, 0, 0, 0)],
    )
