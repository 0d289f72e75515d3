"""Queries that merge staged records into the players table using different merge strategies."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_delete
from wakeline.jobs import merges
from wakeline.operators import arrivals, merge
from wakeline.schemas import ARRIVAL_ORDER, EVENT_ORDER
from wakeline.sinks.database import DatabaseTable, connect_to_postgres
from wakeline.sinks.players import PlayersTable
from wakeline.sources.tables import (
    read_validated_parquet,
    read_table,
    read_tables,
    stream_table,
)
from wakeline.streaming.apply import RecordLoader
from wakeline.workspace import new_temp_path

# Spark config key for the optional PostgreSQL connection string.
DATABASE_SETTING = "spark.wakeline.databaseUri"


def _write_target_copy(players: DataFrame, output_dir: str) -> PlayersTable:
    target = PlayersTable(players.sparkSession, f"{output_dir}/players")
    target.create(players)
    return target


def upsert_staged_into_players(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert all records into a copy of the target, keeping the latest change and writing deletes as tombstones.

    Each player's original creation time is preserved. The merge is atomic.
    """
    players = read_validated_parquet(spark, f"{data_dir}/players.parquet", "players")
    records = read_validated_parquet(
        spark, f"{data_dir}/staged_records.parquet", "staged_records"
    )
    target = _write_target_copy(players, work_dir or new_temp_path(spark, "merge"))
    merges.merge_records(target, records)
    return target.read()


def upsert_batches_into_database(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all records into a keyed table with transactional upserts, keeping the latest by arrival order.

    Writes to the `players` table in the database configured by `DATABASE_SETTING`. If that is unset, falls back
    to a file-based table that commits each micro-batch as one atomic bulk write.
    """
    output_dir = work_dir or new_temp_path(spark, "loader")
    if uri := spark.conf.get(DATABASE_SETTING, None):
        target = DatabaseTable(partial(connect_to_postgres, uri), order=ARRIVAL_ORDER)
    else:
        target = PlayersTable(spark, f"{output_dir}/players", ARRIVAL_ORDER)
    target.create(read_table(spark, data_dir, "players"))
    RecordLoader(spark, target, output_dir).run(
        stream_table(spark, data_dir, "staged_records")
    )
    return target.read()


def upsert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as an insert or an update when applied in arrival order.

    The CDC operation is ignored: a delete for an unknown player inserts a tombstone.
    """
    return arrivals.classify_upserts(
        *read_tables(spark, data_dir, "staged_records", "players")
    )


def merge_with_hard_deletes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge all records into a copy of the target, applying deletes as hard deletes.

    Intended for consumers that cannot filter tombstones. A player who reappears is inserted as a new row.
    """
    players, records = read_tables(spark, data_dir, "players", "staged_records")
    target = _write_target_copy(
        players.filter(~is_delete()), work_dir or new_temp_path(spark, "merge")
    )
    merges.merge_records(target, records, merge.combine_with_hard_deletes)
    return target.read()


def guarded_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all records onto a copy of the target without overwriting newer rows.

    This makes it safe to replay old records. The `action` column reports the outcome for each id.
    """
    players, records = read_tables(spark, data_dir, "players", "staged_records")
    output_dir = work_dir or new_temp_path(spark, "replay")
    target = _write_target_copy(players, output_dir)
    actions = merges.replay_without_overwriting_newer(
        target, records, f"{output_dir}/actions"
    )
    return target.read().join(actions, "id", "left").fillna({"action": "untouched"})


def tombstone_purge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List soft-deleted players and purge tombstones older than a week from a copy of the target.

    The result includes each player's last known username, which the tombstone does not retain.
    """
    players, records = read_tables(spark, data_dir, "players", "staged_records")
    output_dir = work_dir or new_temp_path(spark, "purge")
    return merges.purge_tombstones(
        _write_target_copy(players, output_dir), records, f"{output_dir}/tombstones"
    )


def repair_target_from_source(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = datetime(2025, 3, 3, 12),
) -> DataFrame:
    """Reconcile a copy of the target with the source export, modifying only mismatched rows.

    Corrects drift caused by lost events. Each repair is logged with the row it replaced.
    """
    players, source = read_tables(spark, data_dir, "players", "source_players")
    output_dir = work_dir or new_temp_path(spark, "repair")
    target = _write_target_copy(players, output_dir)
    merges.repair_from_source(target, source, run_time, f"{output_dir}/repairs")
    return target.read()


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compact_at: Sequence[datetime] = (datetime(2025, 3, 6), datetime(2025, 3, 9)),
) -> DataFrame:
    """Append records to a change log by arrival time, compact it at the given times, and return the current state.

    Compaction keeps reads fast without changing their results, even with late-arriving records.
    """
    output_dir = work_dir or new_temp_path(spark, "change-log")
    table = PlayersTable(spark, output_dir, EVENT_ORDER, retention=timedelta(0))
    pending = read_table(spark, data_dir, "staged_records")
    for cutoff in sorted(compact_at):
        has_arrived = F.col("received_at") < clock.literal(cutoff)
        table.upsert(pending.filter(has_arrived))
        table.compact()
        pending = pending.filter(~has_arrived)
    table.upsert(pending)
    return merge.states_to_player_rows(
        table.states(),
        F.col("earliest.position.event_id").alias("first_event_id"),
        F.col("latest.position.event_id").alias("last_event_id"),
    )
