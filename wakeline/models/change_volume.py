"""Forecast the source's hourly change volume."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.models.reports import add_report
from wakeline.plans.evaluation import frees_scratch, materialize
from wakeline.sinks.versioned import store

_HOUR = timedelta(hours=1)


def count_hourly_events(
    records: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Count distinct `events` per hour in [`since`, `until`), filling hours that have no events with 0."""
    changed_at = F.col("cdc_timestamp")
    start = clock.literal(since)
    hourly_counts = (
        records.filter((changed_at >= start) & (changed_at < clock.literal(until)))
        .groupBy(clock.period_start(changed_at, _HOUR).alias("hour_start"))
        .agg(F.count_distinct("event_id").alias("events"))
    )
    hour_spine = records.sparkSession.range((until - since) // _HOUR).select(
        clock.add_micros(start, F.col("id") * clock.duration_micros(_HOUR)), F.lit(0)
    )
    return (
        hourly_counts.union(hour_spine)
        .groupBy("hour_start")
        .agg(F.sum("events").alias("events"))
    )


@frees_scratch
def forecast_day(
    records: DataFrame, day: date, output_dir: str, history_days: int = 7
) -> DataFrame:
    """Forecast each hour of `day` as the median of that hour and the two adjacent hours on the preceding days.

    The median is robust to bulk updates and outages, and adjacent hours smooth it; the target hour has double
    weight. Saves the forecast and a report comparing it with a baseline that always predicts the overall median.
    """
    midnight = datetime.combine(day, time())
    volumes = count_hourly_events(
        records, midnight - timedelta(days=history_days), midnight + timedelta(days=1)
    )
    volumes = materialize(
        volumes.withColumn("hour", F.hour("hour_start")), "hourly-volumes"
    )
    is_history = F.col("hour_start") < clock.literal(midnight)

    hourly_profile = (
        volumes.filter(is_history)
        .withColumn("shift", F.explode(F.lit([-1, 0, 0, 1])))
        .groupBy(F.pmod(F.col("hour") + F.col("shift"), F.lit(24)).alias("hour"))
        .agg(F.median("events").alias("forecast_events"))
    )
    actual = volumes.filter(~is_history).withColumnRenamed("events", "actual_events")
    forecast = store(
        actual.join(hourly_profile, "hour").drop("hour"), f"{output_dir}/forecast"
    )

    baseline = volumes.filter(is_history).select(F.median("events")).scalar()
    metrics = forecast.agg(
        F.avg(F.abs(F.col("forecast_events") - F.col("actual_events"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(baseline - F.col("actual_events"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    add_report(records.sparkSession, output_dir, **metrics.first().asDict())
    return forecast
