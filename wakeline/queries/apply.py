"""Queries that validate topic messages and apply them to the players table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_live
from wakeline.jobs import erasure, outage_drill, topic_upkeep
from wakeline.operators import dead_letters, documents, merge, messages
from wakeline.plans.evaluation import use_all_cores
from wakeline.schemas import MESSAGE_ORDER, MESSAGE_POSITION, SOURCE_PLAYERS
from wakeline.sinks.players import PlayersTable
from wakeline.sinks.versioned import VersionedTable, store
from wakeline.sources.tables import read_table, read_tables, stream_table
from wakeline.streaming.apply import ApplyJob
from wakeline.streaming.replicate import ReplicationPipeline
from wakeline.workspace import new_temp_path


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_all_cores(read_table(spark, data_dir, "topic_messages"))


def _copy_target(spark: SparkSession, data_dir: str, folder: str) -> PlayersTable:
    target = PlayersTable(spark, f"{folder}/players")
    target.create(read_table(spark, data_dir, "players"))
    return target


def message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as valid, control or dead letter, with the first rejection reason.

    Types are not coerced: a level of "5" or 5.0 is rejected, as is a duplicate key or trailing text.
    """
    return (
        messages.with_route(_topic(spark, data_dir))
        .select(*MESSAGE_POSITION, "route", "reason")
        .distinct()
    )


def message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed player record.

    These rows are the input to the upsert. Missing fields get defaults, and scores keep full 64-bit precision.
    """
    return messages.get_valid_records(_topic(spark, data_dir)).distinct()


def control_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drops, renames, invalidations and unknown operations on the topic.

    They must not be written as rows, but their effect on the target needs manual review.
    """
    control_df = messages.filter_by_route(_topic(spark, data_dir), messages.CONTROL)
    return control_df.select(
        *MESSAGE_POSITION, *messages.control_event_columns()
    ).distinct()


def hourly_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, control and rejected messages per publish hour.

    A spike in one rejection reason shows when a bad producer release was deployed.
    """
    hour_start = clock.period_start(F.col("published_at"), timedelta(hours=1))
    return messages.count_outcomes(_topic(spark, data_dir), hour_start=hour_start)


def partition_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, control and rejected messages per partition, to distinguish broker from producer faults."""
    return messages.count_outcomes(
        _topic(spark, data_dir),
        topic=F.col("topic"),
        partition_id=F.col("partition_id"),
    )


def silent_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often accepted messages get a default value, a null timestamp or a fallback id.

    These cases raise no error, so they would otherwise go unnoticed.
    """
    return documents.count_silent_defaults(_topic(spark, data_dir))


def extra_fields_side_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each player's current document fields that are not in the target schema.

    Keeps new fields queryable until a column is added for them. Only the latest document is used.
    """
    folder = work_dir or new_temp_path(spark, "extra-fields")
    return store(documents.get_current_extra_fields(_topic(spark, data_dir)), folder)


def dead_letter_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every malformed message and return the size and digest of each stored payload.

    Payloads keep their original bytes so that they can be inspected and replayed.
    """
    folder = work_dir or new_temp_path(spark, "dead-letters")
    dead_letters_df = topic_upkeep.collect_dead_letters(_topic(spark, data_dir), folder)
    return dead_letters_df.select(
        *MESSAGE_POSITION,
        "reason",
        "published_at",
        F.octet_length("msg_value").cast("bigint").alias("payload_bytes"),
        F.sha2("msg_value", 256).alias("payload_sha256"),
    )


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover dead letters whose only error is an incorrectly formatted number.

    Recovered records are stored for the upsert; the rest stay in quarantine.
    """
    folder = work_dir or new_temp_path(spark, "redrive")
    recovered_df, unrecoverable_df = topic_upkeep.redrive_dead_letters(
        _topic(spark, data_dir), folder
    )
    record_columns = (
        "event_id",
        "id",
        "username",
        "level",
        "score",
        "cdc_operation",
        "cdc_timestamp",
    )
    return recovered_df.select(
        *MESSAGE_POSITION, F.lit(True).alias("recovered"), *record_columns
    ).unionByName(
        unrecoverable_df.select(*MESSAGE_POSITION, F.lit(False).alias("recovered")),
        allowMissingColumns=True,
    )


def dead_letter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group malformed messages by root cause, with a time range and an example for each.

    Reduces thousands of dead letters to a short list of issues to fix.
    """
    return dead_letters.cluster_by_cause(_topic(spark, data_dir))


def topic_rekey_and_compact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rekey the topic by player and compact it to the latest message per player.

    A new consumer can bootstrap from this instead of replaying the full history. Deletes are retained.
    """
    folder = work_dir or new_temp_path(spark, "topic")
    compacted_df = store(
        messages.get_latest_message_per_player(_topic(spark, data_dir)), folder
    )
    return compacted_df.select(
        F.col("msg_key").cast("string"),
        F.col("partition_id").alias("source_partition_id"),
        F.col("msg_offset").alias("source_offset"),
        "event_id",
        "cdc_operation",
        F.sha2("msg_value", 256).alias("payload_sha256"),
        "superseded",
    )


def trim_consumed_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: datetime = datetime(2025, 3, 13, 12),
) -> DataFrame:
    """Drop expired messages read by all consumer groups from a copy of the topic, and report per partition.

    `held_by` shows whether the rest are retained because of consumer lag or because they have not expired.
    No group loses an unconsumed message.
    """
    folder = work_dir or new_temp_path(spark, "retention")
    topic_copy = VersionedTable(spark, f"{folder}/topic")
    retained_df = (
        topic_copy.read()
        if topic_copy.exists()
        else read_table(spark, data_dir, "topic_messages")
    )
    return topic_upkeep.trim_topic(
        retained_df, read_table(spark, data_dir, "offset_commits"), cut_off, folder
    )


def erase_deleted_players(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the record log and the topic without deleted players' earlier data, and count the erased rows.

    Malformed payloads that reference a deleted player are also erased. Delete events are retained so that
    lagging consumers still see them.
    """
    records, players = read_tables(spark, data_dir, "staged_records", "players")
    return erasure.erase_deleted(
        records,
        _topic(spark, data_dir),
        players,
        work_dir or new_temp_path(spark, "erasure"),
    )


def live_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current players by merging the topic with the target, excluding tombstones and invalid rows.

    This is the reader-facing view, computed in one pass without running the apply job.
    """
    records = messages.get_valid_records(_topic(spark, data_dir))
    merged_df = merge.upsert(
        read_table(spark, data_dir, "players"), records, MESSAGE_ORDER
    )
    return merged_df.filter(is_live()).select(*SOURCE_PLAYERS.names)


def apply_topic_to_players(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the apply job over the whole topic, writing to a copy of the target.

    Invalid messages are dead-lettered, the latest change per player wins, and offsets are committed last.
    """
    folder = work_dir or new_temp_path(spark, "apply")
    target = _copy_target(spark, data_dir, folder)
    ApplyJob(spark, target, folder).run(stream_table(spark, data_dir, "topic_messages"))
    return target.read()


def apply_resume_after_commits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume from the apply consumer group's committed offsets, applying only the remaining messages.

    The latest commit is used even if it rewound the offset, since that is where a consumer would resume.
    """
    folder = work_dir or new_temp_path(spark, "apply")
    target = _copy_target(spark, data_dir, folder)
    job = ApplyJob(spark, target, folder)
    job.take_over(read_table(spark, data_dir, "offset_commits"))
    job.run(stream_table(spark, data_dir, "topic_messages"))
    return target.read()


def apply_stop_during_outage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate an outage: stop the apply job while writes fail, then while they hang, and let a new job finish.

    Reports each run's outcome, commits, pending messages and number of changed players.
    """
    folder = work_dir or new_temp_path(spark, "drill")
    retained_df, commit_log = read_tables(
        spark, data_dir, "topic_messages", "offset_commits"
    )
    stream = stream_table(spark, data_dir, "topic_messages")
    return outage_drill.rehearse(
        stream, retained_df, commit_log, _copy_target(spark, data_dir, folder), folder
    )


def apply_topic_legacy_mode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the topic in publish order, writing control events as rows and using zero-value timestamps.

    Reproduces the table that a naive consumer builds, for comparison during a migration.
    """
    return topic_upkeep.apply_in_legacy_mode(
        _topic(spark, data_dir), work_dir or new_temp_path(spark, "legacy")
    )


def replicate_changes_to_players(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Capture the change stream into a topic and apply it to a copy of the target.

    Fails unless every event is accounted for as a record, control event, dead letter or quarantined event.
    """
    folder = work_dir or new_temp_path(spark, "replication")
    target = _copy_target(spark, data_dir, folder)
    ReplicationPipeline(spark, target, folder).run(
        stream_table(spark, data_dir, "change_events")
    )
    return target.read()


def bootstrap_snapshot_then_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap a new replica from the source snapshot, then catch up from the change stream.

    The snapshot is needed because most players were created before the stream's earliest event.
    """
    folder = work_dir or new_temp_path(spark, "replica")
    target = PlayersTable(spark, f"{folder}/players")
    pipeline = ReplicationPipeline(spark, target, folder)
    pipeline.load_export(read_table(spark, data_dir, "source_players"))
    pipeline.run(stream_table(spark, data_dir, "change_events"))
    return target.read()
