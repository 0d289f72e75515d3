"""Models trained and evaluated on a time-based split of the logs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import batch_writes, change_volume, incidents
from wakeline.sources.tables import read_table, read_tables
from wakeline.workspace import new_temp_path

TRAIN_BEFORE = datetime(2025, 3, 9)


def write_latency_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Return predicted and actual latency for batch writes in the holdout period.

    Models the effect of batch size, worker and time of day on latency, to help tune batch sizes.
    """
    batches, records = read_tables(spark, data_dir, "batch_writes", "staged_records")
    output_dir = work_dir or new_temp_path(spark, "latency-model")
    return batch_writes.train_latency_model(batches, records, train_before, output_dir)


def predict_write_failures(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Return the predicted failure risk and actual outcome for batch writes in the holdout period.

    Uses only features available before the write, so a high-risk batch can be split or delayed.
    """
    batches, records = read_tables(spark, data_dir, "batch_writes", "staged_records")
    output_dir = work_dir or new_temp_path(spark, "failure-model")
    return batch_writes.train_failure_model(batches, records, train_before, output_dir)


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: date = date(2025, 3, 10),
) -> DataFrame:
    """Return forecast and actual hourly change volume for `day`, training on the preceding week.

    Intended for capacity planning: the forecast captures daily seasonality and ignores one-off bulk updates.
    """
    records = read_table(spark, data_dir, "staged_records")
    return change_volume.forecast_day(
        records, day, work_dir or new_temp_path(spark, "forecast")
    )


def detect_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents where an instance had anomalous throughput, latency or errors, or stopped reporting.

    Each instance's baseline uses its most recent non-anomalous minutes, so a long incident cannot skew it.
    """
    return incidents.find_incidents(read_table(spark, data_dir, "metric_samples"))
