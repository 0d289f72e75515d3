"""Per-key sessionization and overlap detection using a sweep line instead of pairwise comparison.

An interval table has a key, an item column that is unique per key, and a half-open range [`start`, `end`)
with `start` < `end`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.plans.evaluation import materialize
from wakeline.plans.ordered import OrderedGroups, max_before, running_max, running_sum

_PARTNERS_PER_BLOCK = 4096


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap: timedelta,
    until: str | None = None,
) -> DataFrame:
    """Add `session_start`. A row that begins more than `gap` after all earlier rows ended starts a new session.

    The first `order_by` column is the start time and `until` is the end time, which defaults to the start. Other
    `order_by` columns only allow large groups with the same timestamp to be split. Duplicate rows may be dropped.
    """
    groups = OrderedGroups(df, keys, order_by)
    start_time = F.col(order_by[0])
    is_same_session = clock.micros_between(
        F.col("_ended"), start_time
    ) <= clock.duration_micros(gap)
    with_prior_end = groups.scan(
        groups.without_flood(df), _ended=max_before(F.col(until or order_by[0]))
    )
    sessions = groups.scan(
        with_prior_end,
        session_start=running_max(F.when(is_same_session, None).otherwise(start_time)),
    )
    return sessions.select(*df.columns, "session_start")


def find_overlapping_pairs(intervals: DataFrame, key: str, item_col: str) -> DataFrame:
    """Return each pair of overlapping intervals within a key, as the structs `earlier` and `later`.

    When a key's intervals are ranked by start time, those that start during a given interval have consecutive
    ranks. Only that rank range is generated, so the work is proportional to the number of overlaps. The range is
    repartitioned in blocks to avoid skew, because one long interval can overlap all the others. Most intervals
    overlap nothing and are filtered out right after the sweep.
    """
    detail_cols = [name for name in intervals.columns if name != key]
    endpoints = F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("opens")),
        F.struct(F.col("end").alias("moment"), F.lit(0).alias("opens")),
    )
    sweep_events = intervals.select("*", F.inline(endpoints))
    ranked = (
        OrderedGroups(sweep_events, [key], ["moment", "opens", item_col])
        .scan(
            sweep_events,
            started=running_sum(F.col("opens")),
            running=running_sum(F.col("opens") * 2 - 1),
        )
        .groupBy(key, *detail_cols)
        .agg(
            F.min("started").alias("rank"),
            F.max("started").alias("reach"),
            F.max(F.col("running") * F.col("opens")).alias("running_at_start"),
        )
        .filter("reach > rank OR running_at_start > 1")
        .drop("running_at_start")
    )
    ranked = materialize(ranked, "ranked-intervals")
    block_end = F.least(F.col("block") + (_PARTNERS_PER_BLOCK - 1), "reach")
    earlier_intervals = (
        ranked.filter("reach > rank")
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.col("rank") + 1, "reach", F.lit(_PARTNERS_PER_BLOCK))
            ),
        )
        .repartition(
            intervals.sparkSession.sparkContext.defaultParallelism, key, "rank", "block"
        )
        .select(
            key,
            F.struct(*detail_cols).alias("earlier"),
            F.explode(F.sequence("block", block_end)).alias("rank"),
        )
    )
    later_intervals = ranked.select(key, "rank", F.struct(*detail_cols).alias("later"))
    return earlier_intervals.join(later_intervals, [key, "rank"]).select(
        key, "earlier", "later"
    )


def build_overlap_edges(intervals: DataFrame, key: str, item_col: str) -> DataFrame:
    """Build edges (`a`, `b`) that preserve the overlap graph's connectivity, with at most one per interval.

    Each interval is linked to the preceding interval with the latest end time, if the two overlap.
    """
    latest_ending = max_before(F.struct("end", item_col))
    return (
        OrderedGroups(intervals, [key], ["start", item_col])
        .scan(intervals, longest=latest_ending)
        .filter("longest.end > start")
        .select(F.col("longest")[item_col].alias("a"), F.col(item_col).alias("b"))
    )
