"""Ad hoc maintenance jobs over a topic's retained messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators import capture_audit, dead_letters, merge, offsets
from wakeline.operators.messages import DEAD, RECORD_COLUMNS, validate
from wakeline.operators.positions import Position
from wakeline.plans.evaluation import cached, frees_scratch, materialize
from wakeline.plans.grouping import count_distinct_longs
from wakeline.schemas import (
    DEAD_LETTERS,
    MESSAGE_POSITION,
    PLAYER_COLUMNS,
    PUBLISH_ORDER,
)
from wakeline.sinks.folded import AppendOnlyTable
from wakeline.sinks.topics import Topic
from wakeline.sinks.versioned import VersionedTable, store, write_tables

# Sentinel for unset timestamps, used by writers that do not support nulls.
ZERO_TIME = "0001-01-01T00:00:00.000000Z"


def collect_dead_letters(messages: DataFrame, output_dir: str) -> DataFrame:
    """Append new malformed messages to the dead-letter table in `output_dir` and return the full table."""
    table = AppendOnlyTable(messages.sparkSession, output_dir, DEAD_LETTERS)
    table.add(table.unseen(dead_letters.dead_letters(messages)))
    return table.read()


def redrive_dead_letters(
    messages: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Repair documents from a topic or dead-letter table that were rejected only for their number formatting.

    Writes and returns the `recovered` records, ready to upsert, and a `quarantine` table of the rest.
    """
    with cached(dead_letters.repair_numbers(messages)) as repair_results:
        tables = write_tables(
            output_dir,
            recovered=repair_results.filter("recovered").select(
                *MESSAGE_POSITION, *RECORD_COLUMNS
            ),
            quarantine=repair_results.filter("NOT recovered").select(
                *DEAD_LETTERS.names
            ),
        )
    return tables["recovered"], tables["quarantine"]


def republish(
    changes: DataFrame,
    messages: DataFrame,
    checkpoint: Position | None,
    topic: Topic,
    rejects_dir: str,
) -> None:
    """Publish events up to `checkpoint` that are missing from `messages`. Invalid ones go to `rejects_dir` instead."""
    with cached(
        capture_audit.build_messages_to_republish(changes, messages, checkpoint)
    ) as missing:
        store(missing.filter("reason IS NOT NULL"), rejects_dir)
        topic.publish(missing.filter("reason IS NULL"))


@frees_scratch
def trim_topic(
    messages: DataFrame, commits: DataFrame, cut_off: datetime, output_dir: str
) -> DataFrame:
    """Drop messages older than `cut_off` that every consumer group has read, and write the rest to `topic`.

    Partitions are only trimmed from the start. Writes and returns a `report` per partition, including emptied ones.
    """
    start_offsets = materialize(
        offsets.compute_retention_offsets(messages, commits, cut_off),
        "retention-starts",
    )
    is_retained = F.expr("(msg_offset >= start_offset) IS TRUE")
    joined = messages.join(start_offsets, "partition_id")
    removal_stats = (
        offsets.get_message_sizes(joined.filter(~is_retained))
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("removed_messages"),
            F.sum("bytes").alias("removed_bytes"),
        )
    )
    retained_messages = store(
        joined.filter(is_retained).select(*messages.columns), f"{output_dir}/topic"
    )
    if (
        previous_report := VersionedTable(messages.sparkSession, f"{output_dir}/report")
    ).exists():
        start_offsets = start_offsets.join(
            previous_report.read().select("partition_id"), "partition_id", "full"
        )
    count_columns = ["removed_messages", "removed_bytes", "kept_messages"]
    report = (
        start_offsets.join(removal_stats, "partition_id", "left")
        .join(
            count_distinct_longs(
                retained_messages, ["partition_id"], "msg_offset", "kept_messages"
            ),
            "partition_id",
            "left",
        )
        .fillna(0, count_columns)
    )
    return store(
        report.select("partition_id", *count_columns, "start_offset", "held_by"),
        f"{output_dir}/report",
    )


def apply_in_legacy_mode(messages: DataFrame, output_dir: str) -> DataFrame:
    """Build the table a legacy consumer would produce, for comparison during a migration.

    A legacy consumer applies messages in publish order, writes control events as rows, and stores
    unset timestamps as `ZERO_TIME`. Malformed messages are listed in `<output_dir>/skipped`.
    """
    is_dead_letter = F.col("route") == DEAD
    formatted_timestamps = {
        name: F.coalesce(clock.format_rfc3339(F.col(name)), F.lit(ZERO_TIME))
        for name in ("created_at", "updated_at")
    }
    with cached(
        validate(messages).select(*PUBLISH_ORDER, *PLAYER_COLUMNS, "route", "reason")
    ) as validated:
        players = merge.states_to_player_rows(
            merge.reduce_records(validated.filter(~is_dead_letter), PUBLISH_ORDER)
        ).withColumns(formatted_timestamps)
        skipped = (
            validated.filter(is_dead_letter).select(*PUBLISH_ORDER, "reason").distinct()
        )
        return write_tables(output_dir, players=players, skipped=skipped)["players"]
