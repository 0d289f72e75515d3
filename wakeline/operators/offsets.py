"""Topic offsets and commits: consumer lag, offset gaps, and commit safety."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.logs import with_write_result
from wakeline.plans.evaluation import materialize
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.ordered import (
    OrderedGroups,
    max_before,
    previous_value,
    row_number,
    running_max,
    running_sum,
)
from wakeline.schemas import EVENT_ORDER, MESSAGE_POSITION, PLAYER_COLUMNS

APPLY_GROUP = "apply"

_OFFSETS_PER_BLOCK = 1024


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if an earlier one has a higher offset."""
    latest = F.max(F.struct("committed_at", "msg_offset"))
    return commits.groupBy("consumer_group", "partition_id").agg(
        latest["msg_offset"].alias("msg_offset"),
        latest["committed_at"].alias("committed_at"),
    )


def get_uncommitted_messages(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Return the messages after one group's `committed` offsets, and all messages in partitions with no commit."""
    committed_offsets = committed.select(
        "partition_id", F.col("msg_offset").alias("_done")
    )
    uncommitted = messages.join(committed_offsets, "partition_id", "left").filter(
        "_done IS NULL OR msg_offset > _done"
    )
    return uncommitted.select(*messages.columns)


def find_commit_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits with a lower offset than an earlier commit, where a restart would have reprocessed messages."""
    partitions = OrderedGroups(
        commits, ["consumer_group", "partition_id"], ["committed_at", "msg_offset"]
    )
    return (
        partitions.scan(
            commits.distinct(), furthest_offset=max_before(F.col("msg_offset"))
        )
        .filter("furthest_offset > msg_offset")
        .select(
            "consumer_group",
            "partition_id",
            "committed_at",
            "msg_offset",
            "furthest_offset",
        )
    )


def compute_backlog(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag in messages and bytes, and the oldest uncommitted publish time, per consumer group and partition.

    Running totals are computed once in descending offset order, and each group takes the totals at its commit.
    """
    committed = materialize(get_latest_commits(commits), "current-commits")
    ranges = materialize(_aggregate_offset_ranges(messages, committed), "offset-ranges")
    commit_markers = (
        _expand_by_consumer_group(
            ranges.groupBy("partition_id").agg(F.max("msg_offset").alias("end_offset")),
            committed,
        )
        .join(
            committed.drop("committed_at"), ["consumer_group", "partition_id"], "left"
        )
        .withColumns({"messages": F.lit(0), "bytes": F.lit(0)})
    )
    # A commit covers the message at its offset, so it sorts before it. A missing commit sorts after all messages.
    sort_keys = {
        "uncommitted": F.col("msg_offset").isNull(),
        "descent": F.bitwise_not("msg_offset"),
    }
    scan_input = ranges.unionByName(
        commit_markers, allowMissingColumns=True
    ).withColumns(sort_keys)
    totals = OrderedGroups(
        ranges.withColumns(sort_keys), ["partition_id"], [*sort_keys, "messages"]
    ).scan(
        scan_input,
        lag_messages=running_sum(F.col("messages")),
        lag_bytes=running_sum(F.col("bytes")),
        earliest=running_max(F.col("earliness")),
    )
    return totals.filter("consumer_group IS NOT NULL").select(
        "consumer_group",
        "partition_id",
        F.col("msg_offset").alias("committed_offset"),
        "end_offset",
        "lag_messages",
        "lag_bytes",
        clock.from_micros(-F.col("earliest")).alias("oldest_waiting_at"),
    )


def get_message_sizes(messages: DataFrame) -> DataFrame:
    """Return the position, publish time and payload size (`bytes`) of each distinct message."""
    size = F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("bytes")
    return messages.select(*MESSAGE_POSITION, "published_at", size).distinct()


def _aggregate_offset_ranges(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Aggregate by offset block, or by single offset in blocks with a commit, so that no range spans a commit."""
    block = clock.floor_div(F.col("msg_offset"), _OFFSETS_PER_BLOCK).alias("block")
    blocks_with_commits = committed.select(
        "partition_id", block, F.lit(True).alias("divided")
    ).distinct()
    return (
        get_message_sizes(messages)
        .select("*", block)
        .join(blocks_with_commits, ["partition_id", "block"], "left")
        .groupBy(
            "partition_id",
            "block",
            F.when(F.col("divided"), F.col("msg_offset")).alias("single"),
        )
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            (-clock.to_micros(F.min("published_at"))).alias("earliness"),
        )
        .drop("block", "single")
    )


def _expand_by_consumer_group(partitions: DataFrame, committed: DataFrame) -> DataFrame:
    """Return one row per partition and `consumer_group`, using the group's row number as the join key."""
    groups = committed.select("consumer_group").distinct()
    numbered_groups = OrderedGroups(committed, [], ["consumer_group"]).scan(
        groups, group_no=row_number()
    )
    expanded = partitions.withColumn(
        "group_no", F.explode(F.sequence(F.lit(1), F.lit(groups.count())))
    )
    return expanded.join(numbered_groups, "group_no").select(
        "consumer_group", *partitions.columns
    )


def compute_retention_offsets(
    messages: DataFrame, commits: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute each partition's `start_offset`: the lowest offset unread by some group or published at or after `cutoff`.

    `held_by` is "consumer" or "age", respectively. Both columns are null if nothing needs to be retained.
    """
    committed = get_latest_commits(commits)
    min_committed = (
        committed.groupBy("partition_id")
        .agg(F.count("*").alias("groups"), F.min("msg_offset").alias("read_up_to"))
        .filter(
            F.col("groups")
            == (group_count := committed.select("consumer_group").distinct().count())
        )
    )
    is_unread = F.lit(group_count > 0) & F.expr(
        "read_up_to IS NULL OR msg_offset > read_up_to"
    )
    reason = F.when(is_unread, "consumer").when(
        F.col("published_at") >= clock.literal(cutoff), "age"
    )
    retained = F.when(
        reason.isNotNull(),
        F.struct(F.col("msg_offset").alias("start_offset"), reason.alias("held_by")),
    )
    start_offsets = (
        messages.join(min_committed, "partition_id", "left")
        .groupBy("partition_id")
        .agg(F.min(retained).alias("start"))
    )
    return start_offsets.select("partition_id", "start.*")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive retained messages in each partition."""
    offsets = messages.select(*MESSAGE_POSITION, "published_at")
    return (
        OrderedGroups(messages, ["partition_id"], ["msg_offset"])
        .scan_distinct(
            offsets, before=previous_value(F.struct("msg_offset", "published_at"))
        )
        .select(
            "partition_id",
            (F.col("before.msg_offset") + 1).alias("gap_start"),
            (F.col("msg_offset") - 1).alias("gap_end"),
            (F.col("msg_offset") - F.col("before.msg_offset") - 1).alias("missing"),
            F.col("before.published_at").alias("published_before"),
            F.col("published_at").alias("published_after"),
        )
        .filter("missing > 0")
    )


def _get_message_write_times(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each staged message with `written_at`, the end time of its first successful write, if any."""
    attempts = with_write_result(records.select(*MESSAGE_POSITION, "batch_id"), batches)
    return attempts.groupBy(*MESSAGE_POSITION).agg(
        F.min("written_at").alias("written_at")
    )


def compute_safe_commit_offsets(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the highest offset per partition that can be committed without skipping an unwritten message."""
    offset = F.col("msg_offset")
    is_written = F.col("written_at").isNotNull()
    partition_stats = (
        _get_message_write_times(records, batches)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_written).alias("unwritten"),
            F.min(F.when(~is_written, offset)).alias("first_unwritten"),
            F.max(F.when(is_written, offset)).alias("last_written"),
        )
    )
    is_safe = F.expr("first_unwritten IS NULL OR msg_offset < first_unwritten")
    return (
        records.join(materialize(partition_stats, "partition-writes"), "partition_id")
        .groupBy(*partition_stats.columns)
        .agg(F.max(F.when(is_safe, offset)).alias("safe_offset"))
        .select(
            "partition_id",
            "messages",
            "unwritten",
            "first_unwritten",
            "safe_offset",
            "last_written",
        )
    )


def find_premature_commits(
    records: DataFrame,
    batches: DataFrame,
    commits: DataFrame,
    consumer_group: str = APPLY_GROUP,
) -> DataFrame:
    """Find messages that were committed before they were written and would have been lost in a crash.

    To avoid a range join, commits and messages are scanned together in descending offset order, tracking
    the earliest commit time seen. Both offset and time are negated to make that a running maximum.
    """
    descending_offset = F.bitwise_not("msg_offset")
    commit_markers = commits.filter(F.col("consumer_group") == consumer_group).select(
        *MESSAGE_POSITION, (-clock.to_micros(F.col("committed_at"))).alias("earliness")
    )
    attempts = with_write_result(records.select(*MESSAGE_POSITION, "batch_id"), batches)
    offsets = (
        attempts.withColumn("is_staged", F.lit(True))
        .unionByName(commit_markers, allowMissingColumns=True)
        .groupBy(*MESSAGE_POSITION)
        .agg(
            F.max("is_staged").alias("is_staged"),
            F.min("written_at").alias("written_at"),
            F.max("earliness").alias("earliness"),
        )
        .withColumn("descent", descending_offset)
    )
    partitions = OrderedGroups(
        records.withColumn("descent", descending_offset), ["partition_id"], ["descent"]
    )
    return (
        partitions.scan(offsets, earliest=running_max(F.col("earliness")))
        .withColumn("covered_at", clock.from_micros(-F.col("earliest")))
        .filter(
            "is_staged AND covered_at IS NOT NULL AND (written_at IS NULL OR written_at > covered_at)"
        )
        .select(*MESSAGE_POSITION, "covered_at", "written_at")
    )


def find_lost_events(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Find events with no successfully written delivery, returning the `cause` and the target's columns.

    `redrive` flags events that are not superseded by a newer record for the same player.
    """
    cause = (
        F.when(F.col("batch_id").isNull(), "unflushed")
        .when(F.col("failed").isNull(), "unlogged")
        .otherwise("failed")
    )
    value_columns = [
        name for name in PLAYER_COLUMNS if name not in ("id", "cdc_timestamp")
    ]
    record = F.struct(
        "cdc_timestamp", "ordinal", "delivery_id", cause.alias("cause"), *value_columns
    )
    is_lost = F.col("written_at").isNull()
    aggregates = F.every(is_lost).alias("is_lost"), F.max(
        F.when(is_lost, record)
    ).alias("last")
    lost = aggregate_by_text(
        with_write_result(records, batches), ["id", "event_id"], *aggregates
    ).filter("is_lost")
    latest = aggregate_by_text(
        records,
        ["id"],
        F.max_by("delivery_id", F.struct(*EVENT_ORDER)).alias("delivery_id"),
    )
    return (
        lost.select("id", "event_id", "last.*")
        .join(
            latest.select("delivery_id", F.lit(True).alias("redrive")),
            "delivery_id",
            "left",
        )
        .fillna({"redrive": False})
    )
