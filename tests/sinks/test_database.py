"""Tests for the relational database sink, using SQLite files."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import timedelta, timezone
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.types import TimestampNTZType

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import append_rows, at, create_df, player, record
from wakeline.operators import merge
from wakeline.queries import duckdb_sql
from wakeline.retry import RetryPolicy
from wakeline.schemas import MESSAGE_ORDER, PLAYERS, STAGED_RECORDS
from wakeline.sinks.database import (
    DatabaseTable,
    Dialect,
    PostgresDialect,
    DatabaseWriteError,
)
from wakeline.sources.tables import read_table, stream_parquet, stream_table
from wakeline.streaming.apply import RecordLoader


def _connect(folder: Path) -> sqlite3.Connection:
    """Open a connection that logs every statement. Each `outage-*` file in `folder` causes one connection failure."""
    for outage_marker in folder.glob("outage-*"):
        outage_marker.unlink()
        raise sqlite3.OperationalError("database is starting up")

    def log_statement(statement: str) -> None:
        with (folder / "statements.log").open("a", encoding="utf-8") as file:
            print(statement, file=file)

    connection = sqlite3.connect(
        folder / "game.db", timeout=60, isolation_level="IMMEDIATE"
    )
    connection.set_trace_callback(log_statement)
    return connection


def _table(folder: Path, **options) -> DatabaseTable:
    return DatabaseTable(
        partial(_connect, folder), Dialect(), **{"connections": 1, **options}
    )


def _create_player_records(spark, count: int):
    return create_df(
        spark, STAGED_RECORDS, [record(index, f"p{index}") for index in range(count)]
    )


def test_streaming_load_over_parallel_connections_keeps_latest_arrivals(
    spark, tmp_path, awkward_dir
):
    table = _table(tmp_path, connections=3, batch_size=100)
    for _ in range(2):
        table.create(read_table(spark, awkward_dir, "players"))
        loader = RecordLoader(spark, table, f"{tmp_path}/state")
        loader.run(stream_table(spark, awkward_dir, "staged_records"))
    assert loader.counters.totals()["batch_writes"] == 1
    assert_matches_sql(
        table.read(),
        duckdb_sql.load_statements()["upsert_batches_into_database"],
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("rows", "transactions", "bulk_loads"),
    [(0, 0, 0), (99, 1, 0), (100, 1, 1), (299, 2, 1)],
)
def test_uses_one_transaction_per_batch_and_bulk_loads_large_batches(
    spark, tmp_path, rows, transactions, bulk_loads
):
    table = _table(tmp_path, batch_size=200)
    table.create()
    table.upsert(_create_player_records(spark, rows))
    statements = (tmp_path / "statements.log").read_text()
    assert "PRIMARY KEY (id)" in statements
    assert (
        statements.count("COMMIT"),
        statements.count("FROM wakeline_incoming WHERE"),
    ) == (transactions, bulk_loads)
    assert table.read().count() == rows


def test_persistent_failure_rolls_back_batch_and_raises(spark, tmp_path):
    table = _table(tmp_path)
    table.create()
    with closing(_connect(tmp_path)) as connection:
        connection.execute(
            "CREATE TRIGGER refuse BEFORE INSERT ON players WHEN (SELECT count(*) FROM players) = 5 "
            "BEGIN SELECT RAISE(FAIL, 'quota reached'); END"
        )
    with pytest.raises(Exception, match="quota reached"):
        table.upsert(_create_player_records(spark, 10))
    assert table.read().isEmpty()


def test_batch_write_is_limited_to_five_attempts(spark, tmp_path):
    table = _table(tmp_path)
    table.create()
    loader = RecordLoader(
        spark, table, f"{tmp_path}/state", RetryPolicy(first_wait_seconds=0)
    )
    for index in range(9):
        (tmp_path / f"outage-{index}").touch()
    with pytest.raises(DatabaseWriteError, match="starting up"):
        loader.write(_create_player_records(spark, 10), "first")
    assert len(list(tmp_path.glob("outage-*"))) == 4
    loader.write(_create_player_records(spark, 10), "first")
    assert table.read().count() == 10


def test_keeps_latest_arrivals_regardless_of_micro_batch_boundaries(
    spark, tmp_path, awkward, awkward_dir
):
    for batch_index in range(3):
        append_rows(
            tmp_path, "staged_records", awkward["staged_records"][batch_index::3]
        )
    table = _table(tmp_path)
    table.create(read_table(spark, awkward_dir, "players"))
    loader = RecordLoader(spark, table, f"{tmp_path}/state")
    loader.run(
        stream_parquet(
            spark,
            f"{tmp_path}/staged_records.parquet",
            STAGED_RECORDS,
            files_per_batch=1,
        )
    )
    assert loader.counters.totals()["batch_writes"] == 3
    assert_matches_sql(
        table.read(),
        duckdb_sql.load_statements()["upsert_batches_into_database"],
        awkward_dir,
    )


def test_bulk_load_preserves_sort_order_of_negative_numbers_and_common_prefix_strings(
    spark, tmp_path
):
    sort_keys = [(-1, "z"), (0, ""), (0, "e"), (0, "e "), (0, "é"), (2**40, "a")]
    batches = [
        [
            record(
                1,
                f"p{n}",
                score=rank,
                ordinal=sort_keys[rank][0],
                event_id=sort_keys[rank][1],
            )
            for n, rank in player_ranks
        ]
        for player_ranks in (
            enumerate([n % 6 for n in range(108)]),
            enumerate([n // 18 for n in range(108)]),
        )
    ]
    table = _table(tmp_path, order=MESSAGE_ORDER)
    table.create()
    for records in batches:
        table.upsert(create_df(spark, STAGED_RECORDS, records))
    expected_states_df = merge.reduce_records(
        create_df(spark, STAGED_RECORDS, batches[0] + batches[1]), MESSAGE_ORDER
    )
    assert_rows_equal(
        table.read(), merge.states_to_player_rows(expected_states_df).collect()
    )


def test_adds_missing_position_columns_to_existing_table(spark, tmp_path):
    with closing(_connect(tmp_path)) as connection:
        connection.execute(
            f"CREATE TABLE players ({', '.join(PLAYERS.names)}, PRIMARY KEY (id))"
        )
    table = _table(tmp_path)
    table.create()
    for sequence_number in (9, 1):
        table.upsert(create_df(spark, STAGED_RECORDS, [record(sequence_number)]))
    assert_rows_equal(table.read().select("score", "created_at"), [(9, at(1))])


def test_id_with_unsupported_nul_is_quarantined_instead_of_merged(spark, tmp_path):
    no_nul_dialect = Dialect()
    no_nul_dialect.stores_nul = False
    table = replace(_table(tmp_path), dialect=no_nul_dialect)
    table.create()
    table.upsert(
        create_df(
            spark,
            STAGED_RECORDS,
            [record(1, "a\ufffd", username="n\0"), record(2, "a\0")],
        )
    )
    assert_rows_equal(table.read().select("id", "username"), [("a\ufffd", "n\ufffd")])
    assert_rows_equal(
        replace(table, name="players_quarantine").read().select("id", "username"),
        [("6100", "name2")],
    )


@pytest.mark.parametrize(
    ("guarded", "name_of_newer_row"), [(False, "name1"), (True, "stored")]
)
def test_guarded_upsert_does_not_overwrite_newer_rows(
    spark, tmp_path, guarded, name_of_newer_row
):
    table = _table(tmp_path, guarded=guarded, name='odd "name"')
    table.create(
        create_df(
            spark,
            PLAYERS,
            [
                player("newer", cdc_timestamp=at(9)),
                player("untimed", cdc_timestamp=None),
            ],
        )
    )
    table.upsert(
        create_df(spark, STAGED_RECORDS, [record(1, "newer"), record(2, "untimed")])
    )
    assert_rows_equal(
        table.read().select("id", "username"),
        [("newer", name_of_newer_row), ("untimed", "name2")],
    )


def test_postgres_dialect_bulk_loads_with_copy_and_decodes_timezone_aware_timestamps():
    cursor = MagicMock()
    PostgresDialect().bulk_load(cursor, "staging", [("a",), ("b",)])
    assert cursor.copy.call_args.args[0].startswith("COPY staging (id, username,")
    assert cursor.copy.return_value.__enter__.return_value.write_row.call_count == 2
    aware_timestamp = at(3600).replace(tzinfo=timezone(timedelta(hours=1)))
    assert PostgresDialect().decode(TimestampNTZType(), [aware_timestamp, None]) == [
        at(0),
        None,
    ]
