"""Queries over the players' change history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import exports
from wakeline.operators import history
from wakeline.sources.tables import read_table, read_tables
from wakeline.workspace import new_temp_path


def player_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store an SCD Type 2 history with one row per player version and its validity period.

    Preserves the values that the target overwrites. A no-op record does not create a new version.
    """
    folder = work_dir or new_temp_path(spark, "history")
    return exports.export_history(read_table(spark, data_dir, "staged_records"), folder)


def players_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_offs: Sequence[datetime] = (
        datetime(2025, 3, 5),
        datetime(2025, 3, 8),
        datetime(2025, 3, 11),
    ),
) -> DataFrame:
    """Store a point-in-time snapshot of the target's expected state at each cutoff.

    Uses source event time regardless of when a record arrived, which suits restores and audits.
    """
    players, records = read_tables(spark, data_dir, "players", "staged_records")
    return exports.export_snapshots(
        players, records, cut_offs, work_dir or new_temp_path(spark, "snapshots")
    )


def change_feed_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the player's before and after images.

    The source sends only new values, but downstream aggregates must also retract the old ones.
    """
    return history.build_change_images(
        *read_tables(spark, data_dir, "staged_records", "players")
    )


def daily_net_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store one net change per player and day, for daily incremental exports.

    A player who is created and deleted on the same day nets out to no change.
    """
    records, players = read_tables(spark, data_dir, "staged_records", "players")
    return exports.export_daily_changes(
        records, players, work_dir or new_temp_path(spark, "daily-changes")
    )


def missing_post_image_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last known values into updates that have no post-image.

    Applied as is, these updates would blank out the player's fields.
    """
    return history.forward_fill_updates(
        *read_tables(spark, data_dir, "staged_records", "players")
    )


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that are invalid for the player's state, indicating lost or out-of-order events."""
    return history.find_lifecycle_violations(
        *read_tables(spark, data_dir, "staged_records", "players")
    )
