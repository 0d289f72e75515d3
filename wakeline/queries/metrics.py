"""Counter, rate and latency queries over service logs and scraped metrics."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import exports, monitoring
from wakeline.operators import log_metrics, sketches
from wakeline.operators.scrapes import ERROR_PANELS, Scrapes
from wakeline.sources.tables import read_table, read_tables
from wakeline.workspace import new_temp_path


def service_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and running totals for the seven service counters.

    Totals are rebuilt from the logs, so they are unaffected by the restarts that reset scraped counters.
    """
    logs = read_tables(
        spark, data_dir, "capture_attempts", "staged_records", "batch_writes"
    )
    return log_metrics.compute_counter_totals(*logs)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of batch write latency.

    Uses the same buckets as the service metrics so the two can be compared. Failed writes are excluded.
    """
    return log_metrics.compute_latency_histogram(
        read_table(spark, data_dir, "batch_writes")
    )


def apply_rates_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record consumption and batch write rates over a trailing one-minute window, every five seconds.

    Reconstructs dashboard throughput for periods where only logs are available.
    """
    return log_metrics.compute_apply_rates(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )


def latency_p99_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bucketed p99 write latency over a trailing five-minute window, every five seconds.

    Reconstructs dashboard latency for periods where only logs are available.
    """
    return log_metrics.compute_trailing_p99(read_table(spark, data_dir, "batch_writes"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily write latency percentiles for row-wise and bulk batches.

    These have no histogram bucketing error, so they are suitable for tuning the bulk threshold.
    """
    return log_metrics.compute_daily_latency_percentiles(
        *read_tables(spark, data_dir, "batch_writes", "staged_records")
    )


def replication_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of replication lag, from source change to successful write.

    Measures target staleness. Events that were never written are counted separately.
    """
    return log_metrics.compute_hourly_replication_lag(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )


def replication_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the replication watermark for each minute, along with pending and lost changes.

    The watermark is the source time up to which the target is complete. A consumer that needs all changes
    up to a given time can wait for the watermark to pass it.
    """
    return log_metrics.compute_replication_watermarks(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )


def approx_distinct_players(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct player counts from persisted daily sketches.

    Sketches are mergeable, so longer periods do not require rescanning the records.
    """
    records = read_table(spark, data_dir, "staged_records")
    output_dir = work_dir or new_temp_path(spark, "sketches")
    return sketches.estimate_distinct_players(
        exports.update_player_sketches(records, output_dir)
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of replication lag per partition.

    Identifies slow partitions without sorting the log. Lag is measured until a worker receives the record.
    """
    return sketches.estimate_lag_quantiles(
        read_table(spark, data_dir, "staged_records")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently changed players, with approximate change counts.

    These hot keys determine the skew of any workload partitioned by player.
    """
    return sketches.find_hot_keys(read_table(spark, data_dir, "staged_records"))


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scraped counters to per-second rates over a trailing one-minute window.

    A decrease is treated as a counter reset. Rates are not extrapolated beyond the samples.
    """
    return Scrapes(read_table(spark, data_dir, "metric_samples")).counter_rates()


def scraped_latency_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p99 write latency across all instances from scraped histogram buckets.

    Percentiles cannot be averaged, so bucket counts over the last five minutes are summed first.
    """
    return Scrapes(read_table(spark, data_dir, "metric_samples")).latency_p99()


def scraped_error_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the publish and write error counters across instances at each tick.

    Samples are forward-filled for up to five minutes to cover missed scrapes.
    """
    return Scrapes(read_table(spark, data_dir, "metric_samples")).latest_totals(
        ERROR_PANELS
    )


def metric_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write five-minute rollups of all scraped series.

    Rollups are small enough for long-term retention, and counter increases remain correct across restarts.
    """
    output_dir = work_dir or new_temp_path(spark, "rollup")
    return monitoring.roll_up_metrics(
        read_table(spark, data_dir, "metric_samples"), output_dir
    )


def dashboard_panels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize the time series for all nine dashboard panels.

    Precomputes throughput, errors, latency, CPU, memory and tasks so the dashboard only has to read them.
    """
    output_dir = work_dir or new_temp_path(spark, "panels")
    return monitoring.refresh_dashboard(
        read_table(spark, data_dir, "metric_samples"), output_dir
    )
