"""Streaming views and monitors that run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.tables import read_table, stream_table
from wakeline.streaming import bursts, distinct, monitors, player_views, publish_delay
from wakeline.workspace import new_temp_path


def stream_dedup_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the record stream so each event appears exactly once.

    Intended for non-idempotent consumers. Redeliveries are dropped no matter how late they arrive.
    """
    records = stream_table(spark, data_dir, "staged_records").select(
        "id",
        "event_id",
        "delivery_id",
        "cdc_operation",
        "cdc_timestamp",
        "username",
        "level",
        "score",
    )
    return distinct.deduplicate_events(
        records, work_dir or new_temp_path(spark, "events")
    )


def stream_current_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each player's current state from the rows emitted by each micro-batch.

    Useful for keeping a player cache in sync. A late-arriving record never overwrites a newer one.
    """
    records = stream_table(spark, data_dir, "staged_records")
    return player_views.track_current_state(
        records, work_dir or new_temp_path(spark, "current-state")
    )


def stream_level_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the count and total score of non-deleted players per level.

    A level change or delete retracts the player from the previous level's totals. Sums may exceed 64 bits.
    """
    records = stream_table(spark, data_dir, "staged_records")
    players = read_table(spark, data_dir, "players")
    return player_views.track_level_totals(
        records, players, work_dir or new_temp_path(spark, "level-totals")
    )


def stream_leaderboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top 100 non-deleted players by score, accounting for score decreases and deletes.

    Ties are broken by id.
    """
    records = stream_table(spark, data_dir, "staged_records")
    players = read_table(spark, data_dir, "players")
    return player_views.track_leaderboard(
        records, players, work_dir or new_temp_path(spark, "leaderboard")
    )


def stream_update_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each player's changes into bursts.

    A burst ends after five minutes of inactivity. Its events could have been coalesced into a single write.
    """
    output_dir = work_dir or new_temp_path(spark, "bursts")
    return bursts.track_bursts(
        stream_table(spark, data_dir, "staged_records"), output_dir
    )


def stream_capture_rate_1m(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the source change rate over a trailing one-minute window, every five seconds.

    Measures the load that capture must sustain. Late-arriving events update the windows they belong to.
    """
    changes = stream_table(spark, data_dir, "change_events")
    return monitors.track_capture_rate(
        changes, work_dir or new_temp_path(spark, "capture-rate")
    )


def stream_publish_delay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each change's publish delay with a stream-stream join of change events and topic messages.

    Separates capture delay from apply delay. A republished event produces multiple rows.
    """
    changes, messages = (
        stream_table(spark, data_dir, name)
        for name in ("change_events", "topic_messages")
    )
    return publish_delay.track_publish_delay(
        changes, messages, work_dir or new_temp_path(spark, "publish-delay")
    )


def stream_partition_stalls(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect partitions from which workers received no records for more than 30 minutes.

    A stall suggests a stuck consumer. A late-arriving record shortens or removes the stall it falls within.
    """
    records = stream_table(spark, data_dir, "staged_records")
    return monitors.track_partition_stalls(
        records, work_dir or new_temp_path(spark, "stalls")
    )


def stream_write_error_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return five-minute windows with failed writes, flagging those that trigger an alert.

    An alert requires at least two failures and a batch failure rate of at least 5%.
    """
    batches = stream_table(spark, data_dir, "batch_writes")
    return monitors.track_write_errors(
        batches, work_dir or new_temp_path(spark, "write-errors")
    )
