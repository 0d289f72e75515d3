"""Approximate statistics for the record log, computed from compact, mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.logs import (
    count_deliveries,
    deduplicate_deliveries,
    drop_missing_source_time,
)
from wakeline.plans.evaluation import materialize

# 2^14 registers: 16 KB at most per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
# With this many counters, a frequent-items sketch finds every key with at least `_CANDIDATE_SHARE` of its rows.
_TRACKED_KEYS = 2000
_CANDIDATE_SHARE = 0.0025
# Merge per-task sketches across this many shards instead of in a single task.
_SKETCH_SHARDS = 256

HOT_SHARE = 0.01


def build_daily_player_sketches(records: DataFrame) -> DataFrame:
    """Return an exact `records` count and a HyperLogLog sketch of `players` for each arrival date."""
    day = F.col("received_at").cast("date")
    # Ids are hashed first, because the sketch would ignore an empty string.
    player_sketch = F.hll_sketch_agg(F.xxhash64("id"), _REGISTER_BITS).alias("players")
    sketches = records.groupBy(day.alias("received_day")).agg(player_sketch)
    return count_deliveries(records, received_day=day).join(sketches, "received_day")


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct player counts using only the daily sketches."""
    day_window = Window.orderBy(F.unix_date("received_day"))

    def estimate_distinct_since(day_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("players").over(day_window.rangeBetween(day_offset, 0))
        )

    return sketches.select(
        "received_day",
        "records",
        estimate_distinct_since(0).alias("day_ids"),
        estimate_distinct_since(-6).alias("week_ids"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_ids"),
    )


def estimate_lag_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate lag percentiles per partition, in seconds from a source change to its arrival at a worker."""
    lag_us = clock.micros_between(F.col("cdc_timestamp"), F.col("received_at"))
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        deduplicate_deliveries(
            drop_missing_source_time(records).withColumn("lag_us", lag_us),
            "partition_id",
            "lag_us",
        )
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx("lag_us", quantiles, _RANK_ACCURACY).alias("lags"),
        )
        .select(
            "partition_id", "records", F.posexplode("lags").alias("place", "lag_us")
        )
        .select(
            "partition_id",
            F.lit(list(percentiles))[F.col("place")].alias("percent"),
            "records",
            (F.col("lag_us") / clock.MICROS_PER_SECOND).alias("lag_seconds"),
        )
    )


def find_hot_keys(records: DataFrame) -> DataFrame:
    """Find every player with at least `HOT_SHARE` of the distinct records, without counting all players.

    A sketch selects the candidates, and a second pass counts only those. The sketch also counts duplicates;
    if there are enough that it may have missed a hot key, it is rebuilt from deduplicated records.
    """
    counts = _count_candidates(records)
    total = counts.agg(F.sum("records")).first()[0] or 0
    if records.count() * _CANDIDATE_SHARE > total * HOT_SHARE:
        counts = _count_candidates(deduplicate_deliveries(records, "id"))
    return counts.filter(
        F.col("id").isNotNull() & (F.col("records") / total >= HOT_SHARE)
    ).select(
        "id",
        F.col("records").alias("estimated_records"),
        F.lit(total).cast("bigint").alias("total_records"),
    )


def _count_candidates(records: DataFrame) -> DataFrame:
    """Count distinct `records` for each hot key candidate, grouping all other keys under a null `id`.

    A key that meets a frequency threshold overall also meets it in at least one shard. This leaves at most
    `_SKETCH_SHARDS * _TRACKED_KEYS / 2` candidates, few enough to broadcast.
    """
    top_keys = F.call_function(
        "approx_top_k", F.col("id"), F.lit(_TRACKED_KEYS // 2), F.lit(_TRACKED_KEYS)
    )
    candidates = (
        records.withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("shard")
        .agg(top_keys.alias("frequent"), F.count("*").alias("rows"))
        .select(F.inline("frequent").alias("candidate", "estimate"), "rows")
        .filter(F.col("estimate") >= F.col("rows") * _CANDIDATE_SHARE)
        .select("candidate")
        .distinct()
    )
    joined = records.join(
        F.broadcast(candidates), F.col("id") == F.col("candidate"), "left"
    )
    return materialize(
        count_deliveries(joined, id=F.col("candidate")), "candidate-loads"
    )
