"""Audits of exactly-once delivery, event ordering and source-to-target consistency."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import exports, topic_upkeep
from wakeline.operators import (
    arrivals,
    capture_audit,
    envelopes,
    offsets,
    reconciliation,
)
from wakeline.operators.positions import get_current_position
from wakeline.plans.evaluation import frees_scratch, use_all_cores
from wakeline.sinks.topics import FolderTopic
from wakeline.sinks.versioned import store
from wakeline.sources.tables import read_validated_parquet, read_table, read_tables
from wakeline.workspace import new_temp_path


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the capture job's retried calls against the retry policy.

    Classifies each call as recovered or exhausted, and counts delays shorter than the required backoff.
    """
    return capture_audit.find_retried_calls(
        read_table(spark, data_dir, "capture_attempts")
    )


def tokens_ahead_of_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose resume token was not checkpointed after, and only after, they were published.

    A premature checkpoint loses the event in a crash; a missing one causes it to be republished.
    """
    return capture_audit.find_unsafe_checkpoints(
        read_table(spark, data_dir, "capture_attempts")
    )


def capture_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes considered published that are missing from the topic, only present malformed, or duplicated.

    Only events up to the current resume token are checked; later ones are still pending.
    """
    changes, messages = map(
        use_all_cores, read_tables(spark, data_dir, "change_events", "topic_messages")
    )
    checkpoint = get_current_position(read_table(spark, data_dir, "resume_tokens"))
    return capture_audit.find_misdelivered_events(changes, messages, checkpoint)


def republish_lost_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish changes that have no usable message on the topic, and return the new messages.

    The capture job will never retry them. Those the apply job would reject again are stored as `unrepairable` instead.
    """
    folder = work_dir or new_temp_path(spark, "republish")
    changes, messages = map(
        use_all_cores, read_tables(spark, data_dir, "change_events", "topic_messages")
    )
    checkpoint = get_current_position(read_table(spark, data_dir, "resume_tokens"))
    topic = FolderTopic(spark, "republished", f"{folder}/topic")
    topic_upkeep.republish(
        changes,
        messages.unionByName(topic.read()),
        checkpoint,
        topic,
        f"{folder}/unrepairable",
    )
    return envelopes.describe_messages(topic.read()).drop("msg_value")


def published_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose content differs from their change event, and list the differing columns.

    A republished event can carry a newer document, which puts the target ahead of its change history.
    """
    changes, messages = map(
        use_all_cores, read_tables(spark, data_dir, "change_events", "topic_messages")
    )
    return capture_audit.find_altered_messages(changes, messages)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition.

    Gaps indicate messages that the broker lost or removed. Each is reported with its bounding timestamps.
    """
    return offsets.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition.

    Counts the actual pending messages, since subtracting offsets overstates the lag when there are gaps.
    """
    return offsets.compute_backlog(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits with a lower offset than an earlier commit for the same group and partition.

    Rewinds explain messages that were consumed twice.
    """
    return offsets.find_commit_rewinds(read_table(spark, data_dir, "offset_commits"))


def safe_commit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest offset per partition that can be committed without skipping an unwritten record.

    Workers finish out of order, so this can be far behind the last written offset.
    """
    return offsets.compute_safe_commit_offsets(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )


def commits_ahead_of_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose offset was committed before they were durably written.

    A crash between the commit and the write would have lost them. Those never written are already lost.
    """
    return offsets.find_premature_commits(
        *read_tables(
            spark, data_dir, "staged_records", "batch_writes", "offset_commits"
        )
    )


def failed_batch_redrive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find events lost in failed or unflushed batches, and store those that still need to be written.

    An event needs no redrive if a newer record for the same player supersedes it.
    """
    records, batches = read_tables(spark, data_dir, "staged_records", "batch_writes")
    lost_events = exports.export_redrive(
        records, batches, work_dir or new_temp_path(spark, "redrive")
    )
    return lost_events.select(
        "id", "event_id", "delivery_id", "cdc_operation", "cause", "redrive"
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered to the workers more than once because they were republished or reread.

    Republishing points to the capture job; rereading points to the consumer's offset commits.
    """
    return arrivals.find_duplicate_events(read_table(spark, data_dir, "staged_records"))


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that arrived after a newer change to the same player.

    A writer that applies records in arrival order would overwrite newer state with them.
    """
    return arrivals.find_late_records(read_table(spark, data_dir, "staged_records"))


def arrival_order_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players that a last-arrival-wins writer leaves on an older change than the source's latest.

    These errors persist: stale values, and players incorrectly deleted or resurrected.
    """
    return arrivals.find_diverging_players(
        read_table(spark, data_dir, "staged_records")
    )


def target_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target rows that violate each data quality rule.

    Reads only the target table, so it can run as a routine check.
    """
    return reconciliation.check_quality(
        read_validated_parquet(spark, f"{data_dir}/players.parquet", "players")
    )


def source_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all players that differ between the source snapshot and the target.

    This is the end-to-end replication check. Each mismatch is reported as missing, extra, incorrectly deleted,
    or differing in the listed columns.
    """
    mismatches = reconciliation.find_mismatches(
        *read_tables(spark, data_dir, "source_players", "players")
    )
    return mismatches.select("id", "finding", "differing_columns")


@frees_scratch
def checksum_drilldown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Narrow down the key ranges in which source and target differ, and store both sides' checksums.

    Only mismatched ranges that are not split further need to be copied.
    """
    ranges = reconciliation.compare_range_checksums(
        *read_tables(spark, data_dir, "source_players", "players")
    )
    return store(ranges, work_dir or new_temp_path(spark, "checksums")).drop(
        "source_checksum", "target_checksum"
    )


def sampled_drift_estimate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, share: float = 0.1
) -> DataFrame:
    """Estimate how much of the target has drifted by comparing a sample, and store the sample's findings.

    A cheap way to decide whether a full reconciliation is needed.
    """
    source, players = read_tables(spark, data_dir, "source_players", "players")
    folder = work_dir or new_temp_path(spark, "sample")
    findings = store(reconciliation.compare_sample(source, players, share), folder)
    return reconciliation.estimate_drift(findings, source, players)
