"""Detect batches that wrote the same player concurrently, which causes lock waits and deadlocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.logs import deduplicate_batches
from wakeline.plans.components import connected_components
from wakeline.plans.evaluation import materialize
from wakeline.plans.intervals import build_overlap_edges, find_overlapping_pairs
from wakeline.plans.joins import lookup_join


def _get_batch_intervals(batches: DataFrame) -> DataFrame:
    """Return the start and end (epoch microseconds) and failure flag of each batch with a measured duration."""
    start = clock.to_micros(F.col("started_at"))
    return deduplicate_batches(
        batches.filter("latency_us > 0"),
        start.alias("start"),
        (start + F.col("latency_us")).alias("end"),
        F.col("error_code").isNotNull().alias("failed"),
    )


def _get_lock_intervals(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the interval during which each batch held the lock on each of its players."""
    locked_keys = (
        records.filter("batch_id IS NOT NULL").select("id", "batch_id").distinct()
    )
    return materialize(
        lookup_join(locked_keys, _get_batch_intervals(batches), "batch_id", "inner"),
        "locks",
    )


def find_conflicting_pairs(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return all pairs of batches that overlap in time and share a player."""
    overlap_us = F.least("earlier.end", "later.end") - F.col("later.start")
    return (
        find_overlapping_pairs(_get_lock_intervals(records, batches), "id", "batch_id")
        .groupBy(
            F.least("earlier.batch_id", "later.batch_id").alias("batch_a"),
            F.greatest("earlier.batch_id", "later.batch_id").alias("batch_b"),
        )
        .agg(
            F.count("*").alias("shared_ids"),
            F.max(overlap_us).alias("overlap_us"),
            F.some(F.col("earlier.failed") | F.col("later.failed")).alias("any_failed"),
        )
    )


def find_conflict_groups(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Assign each conflicting batch to its connected component, identified by the smallest batch id in it."""
    edges = build_overlap_edges(_get_lock_intervals(records, batches), "id", "batch_id")
    components = connected_components(edges).toDF("batch_id", "group_id")
    group_stats = (
        components.join(_get_batch_intervals(batches), "batch_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_batches"),
            F.count_if("failed").alias("group_failed"),
        )
    )
    return lookup_join(components, group_stats, "group_id", "inner")
