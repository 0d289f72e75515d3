"""Maintain the dashboard and long-term metrics tables, partitioned by day.

Raw samples expire, so each run sees only a window of them. Incremental runs over consecutive or overlapping
windows produce the same output as a single run over all samples, regardless of the window boundaries.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.log_metrics import LATENCY_WINDOW, RATE_WINDOW
from wakeline.operators.scrapes import (
    ROLLUP_PERIOD,
    SERIES_KEYS,
    STALENESS,
    Scrapes,
    merge_summaries,
)
from wakeline.schemas import METRIC_SAMPLES, require_columns
from wakeline.settings import require_settings
from wakeline.sinks.versioned import VersionedTable, partition_value

# How much sample history is needed to compute a panel's value at a given tick.
LOOKBACK_WINDOW = max(RATE_WINDOW, LATENCY_WINDOW, STALENESS)


def refresh_dashboard(
    samples: DataFrame, output_dir: str, since: datetime | None = None
) -> DataFrame:
    """Recompute ticks with a complete lookback window, optionally only from `since` onward, and return all ticks.

    The most recent samples are stored alongside the panels to provide lookback history for the next run.
    """
    require_settings(output_dir=output_dir)
    require_columns(samples, METRIC_SAMPLES, "metric samples")
    table = _open_daily_table(samples, output_dir)
    lookback_table = VersionedTable(samples.sparkSession, f"{output_dir}/last_samples")
    samples = samples.select(*METRIC_SAMPLES.names)
    scraped_at = F.col("scraped_at")
    min_time, max_time = _get_time_range(samples)
    if min_time is None:
        return table.read().drop("day") if table.exists() else Scrapes(samples).panels()

    high_watermark = (
        _get_time_range(lookback_table.read())[1]
        if lookback_table.exists()
        else min_time
    )
    start = max(min(high_watermark, min_time + LOOKBACK_WINDOW), since or datetime.min)
    end = max_time
    if lookback_table.exists():
        samples = samples.union(
            lookback_table.read().filter(scraped_at < clock.literal(min_time))
        )
    if max_time >= high_watermark:
        end += LOOKBACK_WINDOW
    panels = Scrapes(
        samples.filter(scraped_at > clock.literal(start - LOOKBACK_WINDOW))
    ).panels()
    _overwrite_time_range(table, panels, "tick", start, end)
    if max_time >= high_watermark:
        lookback_table.replace(
            samples.filter(scraped_at > clock.literal(max_time - LOOKBACK_WINDOW))
        )
    return table.read().drop("day")


def roll_up_metrics(samples: DataFrame, output_dir: str) -> DataFrame:
    """Downsample the retained `samples`. Stored periods are overwritten if fully covered, and extended otherwise."""
    require_settings(output_dir=output_dir)
    require_columns(samples, METRIC_SAMPLES, "metric samples")
    table = _open_daily_table(samples, output_dir)
    if not table.exists():
        _overwrite_time_range(
            table, Scrapes(samples).rollup(), "period_start", datetime.min, datetime.max
        )
    elif (time_range := _get_time_range(samples))[0]:
        min_time, max_time = map(clock.literal, time_range)
        earlier_periods = (
            table.read().drop("day").filter(F.col("period_start") < min_time)
        )
        later_periods = table.read().drop("day").filter(F.col("last_at") > max_time)
        merged = merge_summaries(
            Scrapes(samples).rollup(after=earlier_periods).unionByName(earlier_periods)
        )
        summaries = merged.join(
            later_periods, [*SERIES_KEYS, "period_start"], "left_anti"
        ).unionByName(later_periods)
        _overwrite_time_range(
            table,
            summaries,
            "period_start",
            time_range[0] - ROLLUP_PERIOD,
            time_range[1],
        )
    return table.read().drop("day", "last_at")


def _open_daily_table(samples: DataFrame, output_dir: str) -> VersionedTable:
    return VersionedTable(samples.sparkSession, output_dir, "day")


def _get_time_range(samples: DataFrame) -> tuple[datetime | None, datetime | None]:
    return samples.agg(F.min("scraped_at"), F.max("scraped_at")).first()


def _overwrite_time_range(
    table: VersionedTable,
    df: DataFrame,
    time_column: str,
    start: datetime,
    end: datetime,
) -> None:
    """Overwrite rows from `start` to `end` with those in `df`. Partitions outside the range are not rewritten."""
    in_range = F.col(time_column).between(clock.literal(start), clock.literal(end))
    df = df.filter(in_range).withColumn("day", F.col(time_column).cast("date"))
    affected_parts = [
        part
        for part in table.parts
        if start.date() <= date.fromisoformat(partition_value(part)) <= end.date()
    ]
    if affected_parts:
        df = df.unionByName(table.read(affected_parts).filter(~in_range))
    table.replace(df.hint("rebalance", "day"), parts=affected_parts)
