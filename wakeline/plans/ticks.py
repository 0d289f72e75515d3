"""Sums over trailing windows, evaluated at every tick of the monitoring clock."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock

# The scrape interval. Ticks fall on multiples of it, aligned to the Unix epoch.
TICK = timedelta(seconds=5)

_TICKS_PER_HOUR = timedelta(hours=1) // TICK


def sum_at_ticks(
    df: DataFrame,
    start_us: Column,
    end_us: Column,
    sums: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `sums` by `keys` and `tick` over the rows where `start_us` <= tick < `end_us`.

    Each row is exploded to its ticks and partially aggregated in the same task, so the exploded rows are not
    shuffled as long as the input is clustered by time. Without keys, any number of rows can share a tick range,
    so they are pre-aggregated and only their totals are exploded.
    """
    tick_us = clock.duration_micros(TICK)
    first_tick = clock.floor_div(start_us - 1, tick_us) + 1
    last_tick = clock.floor_div(end_us - 1, tick_us)
    ranges_df = df.withColumns(
        {"_first": first_tick, "_last": last_tick, **sums}
    ).filter("_first <= _last")
    totals = [F.sum(name).alias(name) for name in sums]
    if not keys:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        hour = clock.floor_div(F.col("_first"), _TICKS_PER_HOUR)
        ranges_df = (
            ranges_df.groupBy("_first", "_last")
            .agg(*totals)
            .repartition(parallelism, hour)
        )
    return (
        ranges_df.withColumn("tick", F.explode(F.sequence("_first", "_last")))
        .groupBy(*keys, "tick")
        .agg(*totals)
        .withColumn("tick", clock.from_micros(F.col("tick") * tick_us))
    )


def trailing_sums(
    df: DataFrame, timestamp: Column, duration: timedelta, sums: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `sums` by `tick` over the rows whose `timestamp` is in [tick - duration, tick)."""
    start_us = clock.to_micros(timestamp) + 1
    return sum_at_ticks(df, start_us, start_us + clock.duration_micros(duration), sums)
