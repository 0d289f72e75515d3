"""Tests for streaming views with out-of-order input, multiple micro-batches and crashes."""

import os
from datetime import timedelta
from random import Random

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import append_rows, at, create_df, player, record, write_tables
from wakeline.queries import duckdb_sql
from wakeline.schemas import PLAYERS, STAGED_RECORDS
from wakeline.sinks.versioned import VersionedTable
from wakeline.sources.tables import read_table, stream_parquet, stream_table
from wakeline.streaming import bursts, distinct, monitors, player_views, publish_delay

VIEWS = {
    "stream_current_state": (player_views.track_current_state, ["staged_records"], []),
    "stream_level_totals": (
        player_views.track_level_totals,
        ["staged_records"],
        ["players"],
    ),
    "stream_leaderboard": (
        player_views.track_leaderboard,
        ["staged_records"],
        ["players"],
    ),
    "stream_update_bursts": (bursts.track_bursts, ["staged_records"], []),
    "stream_capture_rate_1m": (monitors.track_capture_rate, ["change_events"], []),
    "stream_publish_delay": (
        publish_delay.track_publish_delay,
        ["change_events", "topic_messages"],
        [],
    ),
    "stream_partition_stalls": (
        monitors.track_partition_stalls,
        ["staged_records"],
        [],
    ),
    "stream_write_error_alerts": (monitors.track_write_errors, ["batch_writes"], []),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends staged records and returns a stream of all records written so far."""

    def append_and_stream(*records: dict):
        append_rows(tmp_path, "staged_records", records)
        return stream_table(spark, tmp_path, "staged_records")

    return append_and_stream


def test_deduplication_emits_each_event_once_unmodified(arrive, tmp_path, awkward):
    records = awkward["staged_records"]
    initial = distinct.deduplicate_events(
        arrive(*records[:100]), f"{tmp_path}/state"
    ).collect()
    final = distinct.deduplicate_events(arrive(*records), f"{tmp_path}/state").collect()
    assert set(initial) < set(final)
    assert sorted((row.id, row.event_id) for row in final) == sorted(
        {(row["id"], row["event_id"]) for row in records}
    )
    assert all(row.asDict() in records for row in final)


def test_reads_late_file_with_old_modification_time(arrive, tmp_path):
    distinct.deduplicate_events(arrive(record(1)), f"{tmp_path}/state")
    (first_file,) = tmp_path.glob("staged_records.parquet/*")
    stream_df = arrive(record(2))
    (late_file,) = set(tmp_path.glob("staged_records.parquet/*")) - {first_file}
    os.utime(late_file, (1e9, 1e9))
    assert distinct.deduplicate_events(stream_df, f"{tmp_path}/state").count() == 2


def test_micro_batch_emits_only_affected_players(spark, arrive, tmp_path):
    player_views.track_current_state(
        arrive(record(5, "a"), record(6, "b")), f"{tmp_path}/state"
    )
    player_views.track_current_state(arrive(record(1, "a")), f"{tmp_path}/state")
    emitted_df = VersionedTable(spark, f"{tmp_path}/state/players").read_last_batch()
    assert_rows_equal(emitted_df.select("id", "score", "created_at"), [("a", 5, at(1))])


def test_leaderboard_is_refilled_when_reserve_is_exhausted(spark, arrive, tmp_path):
    players_df = create_df(
        spark,
        PLAYERS,
        [player(name, score=100 - rank) for rank, name in enumerate("abcde")],
    )

    def update_leaderboard(*records: dict) -> str:
        top_df = player_views.track_leaderboard(
            arrive(*records), players_df, f"{tmp_path}/state", size=2, reserve=1
        )
        return "".join(row.id for row in top_df.orderBy("place").collect())

    assert update_leaderboard(record(1, "a", score=0)) == "bc"
    assert update_leaderboard(record(2, "b", cdc_operation="delete")) == "cd"
    assert (
        update_leaderboard(record(3, "a", score=98), record(0, "b", score=999)) == "ac"
    )


def test_event_counts_once_per_burst_as_bursts_extend_and_merge_on_late_record(
    arrive, tmp_path
):
    def update_bursts(*records: dict):
        return bursts.track_bursts(arrive(*records), f"{tmp_path}/state").drop("id")

    initial_df = update_bursts(
        record(0, event_id="twice"), record(600, event_id="twice"), record(901)
    )
    assert initial_df.count() == 3
    extended_df = update_bursts(
        record(1000, event_id="e0901"), record(1100, event_id="twice")
    )
    last_burst = (at(901), at(1100), 2, False)
    assert_rows_equal(
        extended_df,
        [(at(0), at(0), 1, False), (at(600), at(600), 1, False), last_burst],
    )
    merged_df = update_bursts(record(300, cdc_operation="delete"))
    assert_rows_equal(merged_df, [(at(0), at(600), 2, True), last_burst])


def test_level_totals_do_not_read_stored_players_for_small_batch(
    spark, arrive, tmp_path
):
    players_df = create_df(
        spark,
        PLAYERS,
        [*(player(name, score=2**63 - 1) for name in "ab"), player("c", level=None)],
    )
    player_views.track_level_totals(
        arrive(record(5, "d")), players_df, f"{tmp_path}/state"
    )
    for file in tmp_path.glob("state/*players/**/*.parquet"):
        file.write_bytes(b"deliberately unreadable")
    late_record = record(4, "d", level=9)
    level_change = record(6, "c", level=2)
    totals_df = player_views.track_level_totals(
        arrive(late_record, level_change), players_df, f"{tmp_path}/state"
    )
    assert_rows_equal(totals_df, [(1, 3, 2**64 + 3), (2, 1, 6)])


def test_level_totals_maintain_state_without_per_player_python_calls(
    spark, arrive, tmp_path
):
    player_views.track_level_totals(
        arrive(record(1)), create_df(spark, PLAYERS, []), f"{tmp_path}/state"
    )
    operators_df = spark.read.format("state-metadata").load(
        f"{tmp_path}/state/checkpoint"
    )
    assert_rows_equal(operators_df.select("operatorName"), [("stateStoreSave",)])


def test_level_totals_count_null_and_duplicate_rows_once(spark, arrive, tmp_path):
    players = [
        player("a"),
        player("a"),
        player(None, level=None, score=None),
        player("b", cdc_operation=None),
    ]

    def update_totals(*records: dict):
        return player_views.track_level_totals(
            arrive(*records), create_df(spark, PLAYERS, players), f"{tmp_path}/state"
        )

    assert_rows_equal(update_totals(), [(1, 1, 10), (None, 1, 0)])
    null_position_record = record(
        2,
        "b",
        score=None,
        cdc_timestamp=None,
        ordinal=None,
        event_id=None,
        delivery_id=None,
    )
    for _ in range(2):
        totals_df = update_totals(
            record(5, None, level=2), record(5, None, level=2), null_position_record
        )
        assert_rows_equal(totals_df, [(1, 2, 10), (2, 1, 5)])
    late_record = record(4, None, level=3)
    delete_record = record(6, "a", cdc_operation="delete")
    assert_rows_equal(
        update_totals(late_record, delete_record, record(7, "b", cdc_operation=None)),
        [(2, 1, 5)],
    )


def test_level_totals_are_correct_when_player_records_span_tasks_and_micro_batches(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng, numbers = Random(0), list(range(12_000))
    rng.shuffle(numbers)

    def make_random_record(number: int) -> dict:
        player_id = "hot" if number % 5 == 0 else f"p{rng.randrange(3000)}"
        operation = rng.choice(["insert", "update", "delete"])
        return record(
            number, player_id, level=rng.randrange(9), cdc_operation=operation
        )

    append_rows(
        tmp_path, "players", [player(f"p{number}") for number in range(2000, 4000)]
    )
    for file_index in range(12):
        append_rows(
            tmp_path, "staged_records", map(make_random_record, numbers[file_index::12])
        )
    stream_df = stream_parquet(
        spark, f"{tmp_path}/staged_records.parquet", STAGED_RECORDS, files_per_batch=3
    )
    totals_df = player_views.track_level_totals(
        stream_df, read_table(spark, tmp_path, "players"), f"{tmp_path}/state"
    )
    assert_matches_sql(
        totals_df,
        duckdb_sql.load_statements()["stream_level_totals"],
        write_tables(tmp_path),
    )


def test_bursts_prune_unrelated_day_partitions(arrive, tmp_path):
    day, gap = 86_400, timedelta(hours=7)
    long_burst = [record(second) for second in range(0, 6 * day, day // 4)]
    bursts.track_bursts(
        arrive(*long_burst, record(-10 * day, "long ago")), f"{tmp_path}/state", gap=gap
    )
    (unrelated_file,) = min(tmp_path.glob("state/bursts/write=*/epoch_day=*")).glob(
        "*.parquet"
    )
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"deliberately unreadable")
    for second in (day // 2 + 1, 5 * day + day // 2 + 1):
        bursts.track_bursts(arrive(record(second)), f"{tmp_path}/state", gap=gap)
    unrelated_file.write_bytes(original_bytes)
    bursts_df = bursts.track_bursts(arrive(), f"{tmp_path}/state", gap=gap)
    assert_rows_equal(bursts_df.select("id", "events"), [("p", 26), ("long ago", 1)])


def test_incremental_bursts_match_single_pass_with_shared_events_across_midnight(
    arrive, tmp_path
):
    rng = Random(0)
    for _ in range(3):
        seconds = (rng.randrange(-12_000, 0) for _ in range(60))
        stream_df = arrive(
            *(
                record(second, rng.choice("ab"), event_id=f"e{rng.randrange(9)}")
                for second in seconds
            )
        )
        incremental_df = bursts.track_bursts(stream_df, f"{tmp_path}/in steps")
    assert_rows_equal(
        incremental_df, bursts.track_bursts(stream_df, f"{tmp_path}/at once").collect()
    )
