import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df, player, record
from wakeline.jobs import exports, merges
from wakeline.operators import merge, reconciliation
from wakeline.schemas import (
    BATCH_WRITES,
    PLAYERS,
    SOURCE_PLAYERS,
    STAGED_RECORDS,
    SchemaMismatchError,
)
from wakeline.sinks.players import PlayersTable
from wakeline.sinks.versioned import VersionedTable
from wakeline.sources.tables import read_table

SECONDS_PER_WEEK = 7 * 86_400


@pytest.fixture
def target(spark, tmp_path, awkward_dir) -> PlayersTable:
    table = PlayersTable(spark, tmp_path / "players")
    table.create(read_table(spark, awkward_dir, "players"))
    return table


def test_merge_is_idempotent_regardless_of_column_order(spark, target, awkward_dir):
    records_df = read_table(spark, awkward_dir, "staged_records")
    merges.merge_records(target, records_df)
    merged_rows = target.read().collect()
    merges.merge_records(target, records_df.select(*reversed(records_df.columns)))
    assert_rows_equal(target.read(), merged_rows)


def test_merge_writes_nothing_on_empty_input_or_schema_mismatch(spark, target):
    merges.merge_records(target, create_df(spark, STAGED_RECORDS, []))
    with pytest.raises(
        SchemaMismatchError, match="score should be bigint but is double"
    ):
        merges.merge_records(
            target,
            create_df(spark, STAGED_RECORDS, [record(1)]).withColumn(
                "score", F.lit(1.0)
            ),
        )
    assert target.table.version == 1


def test_guarded_replay_is_idempotent(spark, target, tmp_path, awkward_dir):
    records_df = read_table(spark, awkward_dir, "staged_records").filter(
        "day(cdc_timestamp) < 9"
    )
    actions_df = merges.replay_without_overwriting_newer(
        target, records_df, tmp_path / "actions"
    )
    assert {row.action for row in actions_df.collect()} == {
        "inserted",
        "updated",
        "stale",
    }
    merged_rows = target.read().collect()
    merges.replay_without_overwriting_newer(target, records_df, tmp_path / "actions")
    assert_rows_equal(target.read(), merged_rows)


def test_purge_removes_only_tombstones_older_than_one_week(spark, tmp_path):
    deleted_at = {
        "expired": at(-SECONDS_PER_WEEK - 0.000001),
        "on the edge": at(-SECONDS_PER_WEEK),
        "untimed": None,
    }
    tombstones = [
        player(player_id, cdc_operation="delete", cdc_timestamp=ts)
        for player_id, ts in deleted_at.items()
    ]
    players_df = create_df(
        spark,
        PLAYERS,
        [*tombstones, player("old but live", cdc_timestamp=at(-9 * SECONDS_PER_WEEK))],
    )
    target = PlayersTable(spark, tmp_path / "players")
    target.create(players_df)
    merges.purge_tombstones(
        target,
        create_df(spark, STAGED_RECORDS, [record(1, received_at=at(0))]),
        tmp_path / "report",
    )
    assert_rows_equal(
        target.read().filter("id != 'p'"),
        players_df.filter("id != 'expired'").collect(),
    )


def test_repair_fixes_and_logs_each_mismatch_once(spark, target, tmp_path, awkward_dir):
    source_df = read_table(spark, awkward_dir, "source_players")
    findings = (
        reconciliation.find_mismatches(source_df, target.read())
        .select("id", "finding")
        .collect()
    )
    for run_time in (at(0), at(60)):
        log_df = merges.repair_from_source(
            target, source_df, run_time, tmp_path / "log"
        )
    assert_rows_equal(log_df.select("id", "finding"), findings)
    assert reconciliation.find_mismatches(source_df, target.read()).isEmpty()
    assert target.table.version == 2


@pytest.mark.parametrize("job", ["merge", "hard deletes", "guarded", "purge", "repair"])
def test_stale_event_redelivered_after_bulk_job_is_ignored(spark, tmp_path, job):
    target = PlayersTable(spark, tmp_path / "players")
    target.upsert(
        create_df(
            spark,
            STAGED_RECORDS,
            [record(1, "a"), record(9, "a"), record(2, "b"), record(3, "b")],
        )
    )
    updates_df = create_df(spark, STAGED_RECORDS, [record(5, "a"), record(8, "b")])
    report_dir = tmp_path / "report"
    source_df = create_df(spark, SOURCE_PLAYERS, [record(9, "a"), record(8, "b")])
    {
        "merge": lambda: merges.merge_records(target, updates_df),
        "hard deletes": lambda: merges.merge_records(
            target, updates_df, merge.combine_with_hard_deletes
        ),
        "guarded": lambda: merges.replay_without_overwriting_newer(
            target, updates_df, report_dir
        ),
        "purge": lambda: merges.purge_tombstones(target, updates_df, report_dir),
        "repair": lambda: merges.repair_from_source(
            target, source_df, at(60), report_dir
        ),
    }[job]()
    target.upsert(create_df(spark, STAGED_RECORDS, [record(1, "a"), record(2, "b")]))
    assert_rows_equal(
        target.read().select("id", "score", "created_at"),
        [("a", 9, at(1)), ("b", 8, at(2))],
    )


def test_hard_deletes_aggregate_skewed_key_without_sort_merge_join(
    spark, target, as_if_large, capsys
):
    rows = [*map(record, range(200)), record(200, "gone", cdc_operation="delete")]
    states = merge.build_merge_states(
        target.states(), create_df(spark, STAGED_RECORDS, rows)
    )
    merge.combine_with_hard_deletes(states).explain()
    plan = capsys.readouterr().out
    assert "partial_max" in plan and "SortMergeJoin" not in plan


def test_hard_deletes_recreate_reinserted_player_and_clean_up_temp_files(
    spark, tmp_path, own_workspace
):
    target = PlayersTable(spark, tmp_path / "players")
    target.create(
        create_df(spark, PLAYERS, map(player, ["back", "gone", "kept", "idle"]))
    )
    updates = [
        *(record(number, "back") for number in (1, 3, 5, 6)),
        record(7, "gone"),
        record(9, "kept"),
    ]
    deletes = [
        record(number, player_id, cdc_operation="delete")
        for number, player_id in ((2, "back"), (4, "back"), (8, "gone"))
    ]
    merges.merge_records(
        target,
        create_df(spark, STAGED_RECORDS, (updates + deletes) * 2),
        merge.combine_with_hard_deletes,
    )
    expected = [("back", 6, at(5)), ("kept", 9, at(-100)), ("idle", 10, at(-100))]
    assert_rows_equal(target.read().select("id", "score", "created_at"), expected)
    assert list(own_workspace.iterdir()) == []


def test_purge_rerun_still_reports_previously_purged_tombstones(spark, tmp_path):
    target = PlayersTable(spark, tmp_path / "players")
    target.create(
        create_df(
            spark,
            PLAYERS,
            [
                player(
                    "old", cdc_operation="delete", cdc_timestamp=at(-SECONDS_PER_WEEK)
                ),
                player("p"),
            ],
        )
    )
    records_df = create_df(
        spark, STAGED_RECORDS, [record(1, cdc_operation="delete", username="")]
    )
    for _ in range(2):
        report_df = merges.purge_tombstones(target, records_df, tmp_path / "report")
        assert_rows_equal(
            report_df,
            [
                ("old", at(-SECONDS_PER_WEEK), "stored", True),
                ("p", at(1), "stored", False),
            ],
        )


def test_redrive_exports_only_lost_events_that_are_not_superseded(spark, tmp_path):
    records_df = create_df(
        spark,
        STAGED_RECORDS,
        [record(1, "superseded"), record(2, "superseded"), record(3, "lost")],
    )
    batches_df = create_df(
        spark, BATCH_WRITES, [(1, 0, at(1), 5, "timeout"), (2, 0, at(2), 5, None)]
    )
    exports.export_redrive(records_df, batches_df, str(tmp_path))
    expected = records_df.filter("id = 'lost'").select(*PLAYERS.names).collect()
    assert_rows_equal(VersionedTable(spark, tmp_path / "redrive").read(), expected)
