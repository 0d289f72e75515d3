"""Streaming health metrics computed from the logs. Input may arrive out of order; late data is never dropped.

Each job stores its output and checkpoint under `state_dir`, and returns the output as of the end of the run.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_delete
from wakeline.operators.envelopes import with_event_header
from wakeline.operators.log_metrics import RATE_WINDOW
from wakeline.plans.grouping import build_bitmaps, bitmap_cardinality
from wakeline.plans.ordered import OrderedGroups, next_value
from wakeline.plans.spans import compute_time_spans
from wakeline.plans.ticks import TICK
from wakeline.sinks.folded import UpsertTable
from wakeline.sinks.versioned import VersionedTable
from wakeline.streaming.runner import RunPolicy, run_aggregate

STALL_THRESHOLD = timedelta(minutes=30)

# An alert fires when a period has at least ALERT_MIN_FAILED failed batches and a failure rate >= 1 / ALERT_ONE_IN.
ALERT_PERIOD = timedelta(minutes=5)
ALERT_MIN_FAILED = 2
ALERT_ONE_IN = 20


def track_capture_rate(
    changes: DataFrame,
    state_dir: str,
    pace: RunPolicy | None = None,
    window: timedelta = RATE_WINDOW,
) -> DataFrame:
    """Track the source's event count, delete count and events per second over the trailing `window` at each tick.

    The state holds one row per window-sized block of ticks. Each event contributes to at most two rows.
    """
    ticks_per_window = window // TICK
    first_tick = F.col("first_tick")
    period = clock.floor_div(
        F.col("cluster_t") * clock.MICROS_PER_SECOND, clock.duration_micros(TICK)
    )

    def build_window_counts(step: int) -> Column:
        in_window = F.col("period").between(
            first_tick + (step - ticks_per_window), first_tick + (step - 1)
        )
        delete_count = F.count_if(in_window & is_delete("operation_type"))
        return F.struct(
            F.lit(step).alias("step"),
            F.count_if(in_window).alias("events"),
            delete_count.alias("deletes"),
        )

    block_start = (
        clock.floor_div(F.col("period") + 1, ticks_per_window) * ticks_per_window
    )
    tick = clock.from_micros((first_tick + F.col("step")) * clock.duration_micros(TICK))
    rates = (
        with_event_header(changes)
        .withColumn("period", period)
        .withColumn(
            "first_tick",
            F.explode(F.array(block_start, block_start + ticks_per_window)),
        )
        .groupBy(first_tick)
        .agg(
            F.array(*map(build_window_counts, range(ticks_per_window))).alias("counts")
        )
        .select(first_tick, F.inline("counts"))
        .filter("events > 0")
        .select(tick.alias("tick"), "events", "deletes")
        .withColumn("rate", F.col("events") / window.total_seconds())
    )
    table = UpsertTable(changes.sparkSession, f"{state_dir}/rates", ["tick"])
    return run_aggregate(rates, table, f"{state_dir}/checkpoint", pace)


def track_partition_stalls(
    records: DataFrame,
    state_dir: str,
    pace: RunPolicy | None = None,
    silence: timedelta = STALL_THRESHOLD,
) -> DataFrame:
    """Track intervals in which a partition was idle for longer than `silence`. An ongoing stall has a null end time.

    A stall cannot fit within a period of that length, so the state only holds each period's first and last arrival.
    """
    periods = records.groupBy(
        "partition_id",
        clock.period_index(F.col("received_at"), silence).alias("period"),
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("silent_from"),
    )

    def find_stalls(periods: DataFrame) -> DataFrame:
        latest_arrival = periods.select(F.max("silent_from")).scalar()
        gap_us = clock.micros_between(
            F.col("silent_from"), F.coalesce("silent_until", latest_arrival)
        )
        gaps = OrderedGroups(periods, ["partition_id"], ["period"]).scan(
            periods, silent_until=next_value(F.col("first_at"))
        )
        return gaps.filter(gap_us > clock.duration_micros(silence)).select(
            "partition_id", "silent_from", "silent_until"
        )

    summary = UpsertTable(
        records.sparkSession, f"{state_dir}/periods", ["partition_id", "period"]
    )
    report = VersionedTable(records.sparkSession, f"{state_dir}/stalls")

    def refresh_report(tag: str) -> None:
        report.replace(find_stalls(summary.read()), tag)

    summary_df = run_aggregate(
        periods, summary, f"{state_dir}/checkpoint", pace, refresh_report
    )
    return report.read() if report.exists() else find_stalls(summary_df)


def track_write_errors(
    batches: DataFrame, state_dir: str, pace: RunPolicy | None = None
) -> DataFrame:
    """Track each period that has a failed batch write, along with its most frequent error and an alert flag.

    The state is the set of batch ids per period and error code, so duplicate rows have no effect.
    """
    batches_with_period = batches.withColumn(
        "period_start", clock.period_start(F.col("started_at"), ALERT_PERIOD)
    )
    batch_ids = build_bitmaps(
        batches_with_period, ["period_start", "error_code"], "batch_id"
    )
    spark = batches.sparkSession
    keys = ["period_start", "error_code", "block"]
    summary = UpsertTable(
        spark, f"{state_dir}/batch_ids", keys, timed_by="period_start"
    )
    report = UpsertTable(spark, f"{state_dir}/alerts", ["period_start"])

    def refresh_report(tag: str) -> None:
        updated_spans = (
            compute_time_spans(summary.read_last_batch(), "period_start")
            if report.exists()
            else None
        )
        report.upsert(
            _compute_alerts(summary.current(summary.stored(updated_spans))), tag
        )

    summary_df = run_aggregate(
        batch_ids, summary, f"{state_dir}/checkpoint", pace, refresh_report
    )
    return report.read() if report.exists() else _compute_alerts(summary_df)


def _compute_alerts(batch_ids: DataFrame) -> DataFrame:
    is_error = F.col("error_code").isNotNull()
    batch_count = F.col("tally")
    failed_count = F.col("failed")
    return (
        batch_ids.groupBy("period_start", "error_code")
        .agg(bitmap_cardinality().alias("tally"))
        .groupBy("period_start")
        .agg(
            F.sum(batch_count).alias("batches"),
            F.sum(F.when(is_error, batch_count)).alias("failed"),
            F.min_by(
                "error_code", F.when(is_error, F.struct(-batch_count, "error_code"))
            ).alias("top_error"),
        )
        .filter(failed_count > 0)
        .withColumn(
            "alert",
            (failed_count >= ALERT_MIN_FAILED)
            & (failed_count * ALERT_ONE_IN >= F.col("batches")),
        )
    )
