"""Service counters, rates and latency metrics, reconstructed from logs."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.histogram import (
    BUCKET_COLUMNS,
    BUCKETS,
    bucket_quantile,
    cumulative_bucket_flags,
)
from wakeline.operators import logs
from wakeline.plans.evaluation import materialize
from wakeline.plans.grouping import (
    count_distinct_longs,
    build_bitmaps,
    bitmap_cardinality,
)
from wakeline.plans.ordered import OrderedGroups, max_before, running_sum
from wakeline.plans.quantiles import exact_quantiles
from wakeline.plans.ticks import TICK, trailing_sums

# The dashboard's trailing windows.
RATE_WINDOW = timedelta(minutes=1)
LATENCY_WINDOW = timedelta(minutes=5)


def _micros_to_seconds(df: DataFrame, columns: dict[str, float]) -> DataFrame:
    return df.withColumns(
        {name: F.col(name) / clock.MICROS_PER_SECOND for name in columns}
    )


def compute_counter_totals(
    attempts: DataFrame, records: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute the seven service counters per day, with running totals. Only a call's final attempt counts."""

    def count_per_day(
        df: DataFrame, time_column: str, id_column: str, **conditions: str
    ) -> DataFrame:
        keys = {
            "counter_day": F.col(time_column).cast("date"),
            **{name: F.expr(sql) for name, sql in conditions.items()},
        }
        return (
            build_bitmaps(df.withColumns(keys), list(keys), id_column)
            .groupBy("counter_day")
            .agg(*(bitmap_cardinality(F.col(name)).alias(name) for name in conditions))
            .unpivot("counter_day", list(conditions), "counter_name", "increase")
        )

    last_attempt = F.max(
        F.struct("attempt_no", "call_type", "error_code", "attempted_at")
    )
    is_token_saved = "call_type = 'save_token' AND error_code IS NULL"
    daily_counts = [
        count_per_day(
            attempts.groupBy("call_id")
            .agg(last_attempt.alias("last"))
            .select("call_id", "last.*"),
            "attempted_at",
            "call_id",
            events_captured=is_token_saved,
            token_saves=is_token_saved,
            publish_errors="call_type = 'publish' AND error_code IS NOT NULL",
        ),
        count_per_day(records, "received_at", "delivery_id", messages_consumed="true"),
        count_per_day(
            batches,
            "started_at",
            "batch_id",
            batch_writes="error_code IS NULL",
            write_errors="error_code IS NOT NULL",
            latency_observations="error_code IS NULL AND latency_us IS NOT NULL",
        ),
    ]
    running_total = F.sum("increase").over(
        Window.partitionBy("counter_name").orderBy("counter_day")
    )
    return (
        reduce(DataFrame.unionByName, daily_counts)
        .filter("increase > 0")
        .select(
            "counter_name",
            "counter_day",
            "increase",
            running_total.alias("running_total"),
        )
    )


def compute_latency_histogram(batches: DataFrame) -> DataFrame:
    """Compute the cumulative histogram of successful write latencies: one row per bucket, even for empty input."""

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    flags = cumulative_bucket_flags(F.col("latency_us"))
    total_us = sum_or_zero(F.col("latency_us").cast("decimal(20, 0)")).cast("double")
    return (
        logs.filter_measured_batches(batches)
        .agg(
            F.map_from_arrays(
                F.lit(list(BUCKETS)), F.array(*map(sum_or_zero, flags.values()))
            ).alias("buckets"),
            F.count("*").alias("total_count"),
            (total_us / clock.MICROS_PER_SECOND).alias("total_seconds"),
        )
        .select(
            F.explode("buckets").alias("le", "cumulative_count"),
            "total_count",
            "total_seconds",
        )
    )


def compute_apply_rates(
    records: DataFrame, batches: DataFrame, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute trailing-window counts and per-second rates of records consumed and batches written at each tick."""
    consumed = records.select("received_at", "delivery_id", F.lit(True))
    written = batches.filter("error_code IS NULL").select(
        "started_at", "batch_id", F.lit(False)
    )
    activity = consumed.union(written).toDF("at", "number", "is_record")
    activity = activity.withColumn("at", clock.period_start(F.col("at"), TICK))
    sums = {
        "consumed": F.expr("if(is_record, tally, 0)"),
        "batches": F.expr("if(is_record, 0, tally)"),
    }
    counts = trailing_sums(
        count_distinct_longs(activity, ["at", "is_record"], "number", "tally"),
        F.col("at"),
        window,
        sums,
    )
    window_seconds = window.total_seconds()
    return counts.withColumns(
        {
            "consume_rate": F.col("consumed") / window_seconds,
            "batch_rate": F.col("batches") / window_seconds,
        }
    )


def compute_trailing_p99(
    batches: DataFrame, window: timedelta = LATENCY_WINDOW
) -> DataFrame:
    """Estimate the trailing-window p99 write latency at each tick from the histogram buckets."""
    flags = cumulative_bucket_flags(F.col("latency_us"))
    cumulative = [F.col(name) for name in BUCKET_COLUMNS]
    return trailing_sums(
        logs.filter_measured_batches(batches), F.col("started_at"), window, flags
    ).select(
        "tick",
        cumulative[-1].alias("observations"),
        bucket_quantile(0.99, cumulative).alias("p99_seconds"),
    )


def compute_daily_latency_percentiles(
    batches: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute exact write latency percentiles per day and write protocol (row-by-row or bulk)."""
    quantiles = {
        "p50_seconds": 0.5,
        "p90_seconds": 0.9,
        "p99_seconds": 0.99,
        "max_seconds": 1.0,
    }
    writes = (
        logs.filter_measured_batches(batches)
        .join(logs.compute_batch_sizes(records), "batch_id")
        .withColumn("write_day", F.col("started_at").cast("date"))
        .withColumn("protocol", logs.write_protocol(F.col("records")))
    )
    sums = {"batches": F.lit(1), "records": F.col("records")}
    return _micros_to_seconds(
        exact_quantiles(
            writes, ["write_day", "protocol"], "latency_us", quantiles, sums
        ),
        quantiles,
    )


def compute_hourly_replication_lag(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag until an event's first successful write, per hour of source time."""
    quantiles = {"p50_seconds": 0.5, "p99_seconds": 0.99, "max_seconds": 1.0}
    events = _get_event_times(records, batches).select(
        clock.period_start(F.col("changed_at"), timedelta(hours=1)).alias("hour_start"),
        clock.micros_between(F.col("changed_at"), F.col("written_at")).alias("lag_us"),
    )
    sums = {"events": F.lit(1), "unwritten": F.col("lag_us").isNull().cast("int")}
    return _micros_to_seconds(
        exact_quantiles(events, ["hour_start"], "lag_us", quantiles, sums), quantiles
    )


def compute_replication_watermarks(
    records: DataFrame, batches: DataFrame, step: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute the replication watermark at the end of each `step` in which an event occurred or was written.

    Each event emits one delta at its source time and one at its write time, regardless of the lag between them.
    The counts are running sums of the deltas, and the `watermark` is the minimum source time among later writes.
    """
    is_write = F.col("is_write")
    is_lost = F.col("written_at").isNull()
    change_period, write_period = (
        clock.period_index(F.col(name), step) for name in ("changed_at", "written_at")
    )
    deltas = (
        _get_event_times(records, batches)
        .withColumn("is_write", F.explode(F.lit([False, True])))
        .filter(~(is_write & is_lost))
        .groupBy(
            F.when(is_write, write_period).otherwise(change_period).alias("period")
        )
        .agg(
            F.sum(
                F.when(
                    write_period > change_period, F.when(is_write, -1).otherwise(1)
                ).otherwise(0)
            ).alias("pending"),
            F.count_if(is_write).alias("written"),
            F.count_if(is_lost).alias("lost"),
            F.max(F.when(is_write, -clock.to_micros(F.col("changed_at")))).alias(
                "earliness"
            ),
        )
    )
    deltas = materialize(
        deltas.withColumn("descent", -F.col("period")), "replication-marks"
    )
    lookahead = OrderedGroups(deltas, [], ["descent"]).scan(
        deltas, earliest=max_before(F.col("earliness"))
    )
    counts = {
        f"{name}_events": running_sum(F.col(name))
        for name in ("pending", "written", "lost")
    }
    totals = OrderedGroups(deltas, [], ["period"]).scan(
        lookahead.select(*deltas.columns, "earliest"), **counts
    )
    tick = clock.from_micros((F.col("period") + 1) * clock.duration_micros(step))
    watermark = F.least(tick, clock.from_micros(-F.col("earliest")))
    return totals.select(tick.alias("tick"), watermark.alias("watermark"), *counts)


def _get_event_times(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return `changed_at` and `written_at` (end of the first successful write) per event with a source time."""
    attempts = logs.with_write_result(logs.drop_missing_source_time(records), batches)
    aggregates = F.min("cdc_timestamp").alias("changed_at"), F.min("written_at").alias(
        "written_at"
    )
    return attempts.groupBy("event_id").agg(*aggregates)
