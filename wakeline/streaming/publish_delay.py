"""Measure the publish delay of each change by joining the change stream with the topic's message stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.envelopes import with_event_header
from wakeline.plans.evaluation import cached
from wakeline.plans.spans import compute_time_spans
from wakeline.schemas import MESSAGE_POSITION
from wakeline.sinks.folded import AppendOnlyTable
from wakeline.streaming.runner import RunPolicy, run_batches

# Bounds on a message's publish time relative to its change. The lower bound is negative to allow for clock skew.
EARLIEST_PUBLISH = timedelta(minutes=-10)
LATEST_PUBLISH = timedelta(hours=2)


def track_publish_delay(
    changes: DataFrame,
    messages: DataFrame,
    state_dir: str,
    pace: RunPolicy | None = None,
) -> DataFrame:
    """Join changes to messages on event id, then store and return the publish delays.

    Late data must not cause missed matches. Spark's stream-stream join could only guarantee that with unbounded
    state for both streams, and would send all duplicates of a republished event to one task. Instead, both streams
    are appended to a log partitioned by day, and each micro-batch is joined with only the few hours that can match.
    """
    events = with_event_header(changes).select(
        F.col("event_id").cast("binary").alias("msg_key"),
        clock.from_seconds(F.col("cluster_t")).alias("moment"),
        "raw_id",
    )
    published = messages.filter("msg_key IS NOT NULL").select(
        "msg_key", F.col("published_at").alias("moment"), *MESSAGE_POSITION
    )
    combined = events.unionByName(published, allowMissingColumns=True)
    history = AppendOnlyTable(
        changes.sparkSession, f"{state_dir}/seen", combined.schema, timed_by="moment"
    )
    delays = AppendOnlyTable(
        changes.sparkSession,
        f"{state_dir}/delays",
        _compute_publish_delays(combined, combined).schema,
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(history.unseen(batch)) as new_rows:
            new_delays = _compute_publish_delays(new_rows, new_rows)
            if history.exists():
                stored_rows = history.stored(
                    compute_time_spans(
                        new_rows, "moment", reach=max(-EARLIEST_PUBLISH, LATEST_PUBLISH)
                    )
                )
                new_delays = new_delays.union(
                    _compute_publish_delays(new_rows, stored_rows)
                ).union(_compute_publish_delays(stored_rows, new_rows))
            # Write the delays first: once a batch is in the history table, a replay would find no new rows in it.
            delays.add(new_delays, tag)
            history.add(new_rows, tag)

    run_batches(combined, process_batch, f"{state_dir}/checkpoint", pace)
    return delays.read()


def _compute_publish_delays(
    event_side: DataFrame, message_side: DataFrame
) -> DataFrame:
    events = event_side.filter("raw_id IS NOT NULL").select(
        "msg_key", "raw_id", F.col("moment").alias("changed_at")
    )
    return (
        events.join(message_side.filter("raw_id IS NULL").drop("raw_id"), "msg_key")
        .withColumn(
            "delay_us", clock.micros_between(F.col("changed_at"), F.col("moment"))
        )
        .filter(
            F.col("delay_us").between(
                clock.duration_micros(EARLIEST_PUBLISH),
                clock.duration_micros(LATEST_PUBLISH),
            )
        )
        .select("raw_id", *MESSAGE_POSITION, "changed_at", "delay_us")
    )
