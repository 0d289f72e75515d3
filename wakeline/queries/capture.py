"""Queries that capture changes from the source collection and publish them to the topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import documents, envelopes, patches
from wakeline.operators.positions import get_current_position
from wakeline.plans.evaluation import use_all_cores
from wakeline.sinks.topics import FolderTopic
from wakeline.sinks.versioned import store
from wakeline.sources.synthetic import write_player_documents
from wakeline.sources.tables import read_table, stream_table
from wakeline.streaming.capture import CaptureJob
from wakeline.workspace import new_temp_path

TOPIC = "changes.players"


def synthetic_source_players(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = 42,
    run_time: datetime = datetime(2025, 3, 17),
) -> DataFrame:
    """Generate as many synthetic players as the source contains, and write them as JSON documents.

    The same seed produces the same players on any cluster, so load tests are reproducible.
    """
    player_count = read_table(spark, data_dir, "source_players").count()
    return write_player_documents(
        spark,
        work_dir or new_temp_path(spark, "new-players"),
        player_count,
        seed,
        run_time,
    )


def change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable change event with its decoded event id, namespace and cluster time.

    Previews what the capture job would publish. Events with a malformed document are excluded.
    """
    return envelopes.describe_events(
        use_all_cores(read_table(spark, data_dir, "change_events"))
    )


def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source changes per day, namespace and operation.

    Shows the operation mix, the number of affected documents, and how often the document is missing.
    """
    return envelopes.count_operations(read_table(spark, data_dir, "change_events"))


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the source documents, and flag the fields that the target drops.

    The source is schemaless, so new fields and type changes show up here first.
    """
    return documents.profile_fields(
        use_all_cores(read_table(spark, data_dir, "change_events"))
    )


def document_patches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the fields that each change added, modified or removed, including unknown and nested fields.

    The stream carries full documents. Patches are much smaller and provide a field-level audit trail.
    """
    changes = use_all_cores(read_table(spark, data_dir, "change_events"))
    return store(
        patches.compute_field_patches(changes),
        work_dir or new_temp_path(spark, "patches"),
    )


def capture_changes_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the capture job over the whole change stream and return the published messages.

    Undecodable events are quarantined, and the position is checkpointed only after the messages are written.
    """
    folder = work_dir or new_temp_path(spark, "capture")
    topic = FolderTopic(spark, TOPIC, f"{folder}/topic")
    CaptureJob(spark, topic, folder).run(stream_table(spark, data_dir, "change_events"))
    return envelopes.describe_messages(topic.read())


def capture_resume_after_token(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume capture from the stored resume token and return the messages published after it.

    This replaces a previous capture job without gaps or duplicates. Without a token, only new events are captured.
    """
    folder = work_dir or new_temp_path(spark, "capture")
    topic = FolderTopic(spark, TOPIC, f"{folder}/topic")
    job = CaptureJob(spark, topic, folder, from_now=True)
    job.take_over(get_current_position(read_table(spark, data_dir, "resume_tokens")))
    job.run(stream_table(spark, data_dir, "change_events"))
    return envelopes.describe_messages(topic.read())
