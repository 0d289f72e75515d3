"""Materialized player views, maintained incrementally from a stream of records that may arrive out of order.

Each job stores its tables and checkpoint under `state_dir`, and returns the view as of the end of the run.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from wakeline.functions.operations import is_live
from wakeline.functions.sort_keys import sort_key
from wakeline.operators import merge
from wakeline.plans.evaluation import cached
from wakeline.plans.grouping import aggregate_by_text
from wakeline.schemas import EVENT_ORDER, PLAYER_COLUMNS
from wakeline.sinks.folded import UpsertTable
from wakeline.sinks.versioned import VersionedTable
from wakeline.sources.tables import create_empty_df, stream_parquet
from wakeline.streaming.runner import (
    RunPolicy,
    materialize_replayed_batch,
    run_aggregate,
    run_batches,
)

# Approximate number of groups per shuffle partition. Balances Python UDF call overhead against memory use.
_BUCKETS_PER_PARTITION = 64


def track_current_state(
    records: DataFrame, state_dir: str, pace: RunPolicy | None = None
) -> DataFrame:
    """Upsert the current row of every player affected by each micro-batch."""
    current_players = merge.states_to_player_rows(merge.reduce_records(records))
    table = UpsertTable(records.sparkSession, f"{state_dir}/players", ["id"])
    return run_aggregate(current_players, table, f"{state_dir}/checkpoint", pace)


def track_level_totals(
    records: DataFrame,
    players: DataFrame,
    state_dir: str,
    pace: RunPolicy | None = None,
) -> DataFrame:
    """Maintain the number of live players and their total score per level.

    Each player's current version is kept in Spark's state store. A micro-batch looks up only its own players,
    retracts their previous contributions and adds the new ones. The `players` snapshot is loaded as part of the
    stream and sorts before every record, so the totals are complete once the backlog is drained.
    """
    spark = records.sparkSession
    snapshot_dir = f"{state_dir}/starting_players"
    snapshot = VersionedTable(spark, snapshot_dir)
    totals = VersionedTable(spark, f"{state_dir}/level_totals")
    snapshot.create(_encode_versions(players, F.lit("")))
    versions = _encode_versions(records, sort_key(records, EVENT_ORDER))
    num_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _BUCKETS_PER_PARTITION
    )
    incoming_versions = (
        versions.union(
            stream_parquet(spark, snapshot.folder / snapshot.parts[0], versions.schema)
        )
        .mapInArrow(_get_latest_per_arrow_batch, versions.schema)
        .groupBy(F.pmod(F.hash("id"), F.lit(num_buckets)))
        .applyInArrow(
            _get_latest_per_micro_batch, "id string, version string, batch_id bigint"
        )
    )
    changes = _emit_version_changes(incoming_versions)

    def process_batch(batch: DataFrame, tag: str) -> None:
        if totals.has_applied(tag):
            materialize_replayed_batch(batch)
        else:
            totals.replace(
                _aggregate_by_level(
                    totals.read().unionByName(batch) if totals.exists() else batch
                ),
                tag,
            )

    run_batches(
        _compute_level_deltas(changes),
        process_batch,
        f"{state_dir}/checkpoint",
        pace,
        mode="update",
    )
    return (
        totals.read()
        if totals.exists()
        else _aggregate_by_level(
            create_empty_df(spark, _compute_level_deltas(changes).schema)
        )
    )


def _encode_versions(df: DataFrame, position: Column) -> DataFrame:
    """Encode each row as a string that sorts by `position`, with level and score appended for live players."""
    level_and_score = F.format_string("%s %s", "level", F.coalesce("score", F.lit(0)))
    return df.select(
        "id",
        F.concat_ws(" ", position, F.when(is_live(), level_and_score)).alias("version"),
    )


def _get_latest_versions(versions: pa.Table) -> pa.Table:
    latest = versions.group_by("id", use_threads=False).aggregate([("version", "max")])
    return latest.rename_columns({"version_max": "version"})


def _get_latest_per_arrow_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the latest version of each player within each Arrow batch.

    Grouped UDFs have no map-side combine, so this reduces hot-key skew before the shuffle.
    """
    for batch in batches:
        yield from _get_latest_versions(pa.table(batch)).to_batches()


def _get_latest_per_micro_batch(versions: pa.Table) -> pa.Table:
    """Return the latest version of each player in the micro-batch, along with the batch id.

    Spark's built-in aggregates would span the entire stream rather than a single micro-batch.
    """
    latest = _get_latest_versions(versions)
    batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    return latest.append_column("batch_id", pa.repeat(batch_id, len(latest)))


def _emit_version_changes(incoming_versions: DataFrame) -> DataFrame:
    """Emit each new current version with `sign` 1, and a retraction of the version it replaces with `sign` -1.

    The state holds each player's two latest versions. At most one arrives per micro-batch, so if it ranks
    first, the second is the one it supersedes. PySpark 4.1 has no public API for its top-k aggregate.
    """
    latest_two = InternalFunction.collect_top_k(
        F.struct("version", "batch_id"), 2, reverse=False
    )
    return (
        aggregate_by_text(
            incoming_versions,
            ["id"],
            latest_two.alias("newest"),
            F.max("batch_id").alias("this_batch"),
        )
        .filter("newest[0].batch_id = this_batch")
        .select(F.posexplode("newest.version").alias("place", "version"))
        .select("version", F.when(F.col("place") == 0, 1).otherwise(-1).alias("sign"))
    )


def _compute_level_deltas(signed_versions: DataFrame) -> DataFrame:
    parts = F.split("version", " ")
    return signed_versions.filter(F.size(parts) == 3).select(
        parts[1].try_cast("int").alias("level"),
        F.col("sign").alias("live_players"),
        (parts[2].cast("decimal(20, 0)") * F.col("sign")).alias("total_score"),
    )


def _aggregate_by_level(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("live_players", "total_score"))
    return contributions.groupBy("level").agg(*sums).filter("live_players > 0")


def track_leaderboard(
    records: DataFrame,
    players: DataFrame,
    state_dir: str,
    pace: RunPolicy | None = None,
    size: int = 100,
    reserve: int = 900,
) -> DataFrame:
    """Maintain the top `size` live players by score.

    The stored leaderboard holds `reserve` extra rows to replace players who drop in rank or are deleted. A micro-batch
    therefore reads only the leaderboard and its own players; a full scan is needed only when the reserve runs out.
    """
    spark = records.sparkSession
    players_table = UpsertTable(spark, f"{state_dir}/players", ["id"])
    leaderboard = VersionedTable(spark, f"{state_dir}/leaderboard")
    players_table.create(players.select(*PLAYER_COLUMNS))
    leaderboard.create(_get_top_players(players, size + reserve))

    def refresh_leaderboard(tag: str) -> None:
        with cached(
            _get_top_players(
                _get_leaderboard_candidates(
                    leaderboard.read(), players_table.read_last_batch()
                ),
                size + reserve,
            )
        ) as updated:
            leaderboard.replace(
                (
                    updated
                    if updated.count() >= size
                    else _get_top_players(players_table.read(), size + reserve)
                ),
                tag,
            )

    current_players = merge.states_to_player_rows(merge.reduce_records(records))
    run_aggregate(
        current_players,
        players_table,
        f"{state_dir}/checkpoint",
        pace,
        refresh_leaderboard,
    )
    return leaderboard.read().filter(F.col("place") <= size).drop("cdc_operation")


def _get_top_players(players: DataFrame, limit: int) -> DataFrame:
    sort_order = (F.desc("score"), F.asc("id"))
    top_players = (
        players.filter(is_live() & F.col("score").isNotNull())
        .orderBy(*sort_order)
        .limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_players.select(
        rank.alias("place"), "id", "username", "level", "score", "cdc_operation"
    )


def _get_leaderboard_candidates(
    leaderboard: DataFrame, updated_players: DataFrame
) -> DataFrame:
    """Return all players who now rank at or above the leaderboard's last entry.

    Players below that cutoff are not tracked by the leaderboard, so their ranks are unknown.
    """
    cutoff = leaderboard.orderBy(F.desc("place")).first()
    if cutoff is None:
        return leaderboard
    score = F.col("score")
    meets_cutoff = (score > cutoff.score) | (
        (score == cutoff.score) & (F.col("id") <= cutoff.id)
    )
    changed = updated_players.join(F.broadcast(leaderboard), "id", "left_semi")
    unchanged = leaderboard.drop("place").join(F.broadcast(changed), "id", "left_anti")
    return unchanged.unionByName(
        updated_players.filter(meets_cutoff).select(*unchanged.columns)
    )
