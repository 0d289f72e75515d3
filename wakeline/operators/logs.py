"""Cleaned views of the worker logs, which may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.plans.grouping import count_distinct_longs
from wakeline.plans.joins import lookup_join

# Batches of at least this many records are bulk-loaded; smaller ones are written row by row.
BULK_THRESHOLD = 100


def deduplicate_deliveries(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per delivery to a worker. A subsequent join on `delivery_id` needs no extra shuffle."""
    return records.select("delivery_id", *columns).dropDuplicates(["delivery_id"])


def count_deliveries(
    records: DataFrame, *keys: str, **derived_keys: Column
) -> DataFrame:
    """Return the exact count of distinct deliveries per group as `records`."""
    return count_distinct_longs(
        records.withColumns(derived_keys),
        [*keys, *derived_keys],
        "delivery_id",
        "records",
    )


def drop_missing_source_time(records: DataFrame) -> DataFrame:
    """Drop records whose timestamp defaulted to the Unix epoch because the message had no cluster time."""
    return records.filter(F.col("cdc_timestamp") != clock.literal(clock.EPOCH))


def deduplicate_batches(batches: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per logged batch. A subsequent join on `batch_id` needs no extra shuffle."""
    return batches.select("batch_id", *columns).dropDuplicates(["batch_id"])


def filter_measured_batches(batches: DataFrame) -> DataFrame:
    """Return the successful batches with a measured duration, for use in latency metrics."""
    measured = batches.filter("error_code IS NULL AND latency_us IS NOT NULL")
    return deduplicate_batches(measured, "started_at", "latency_us")


def compute_batch_sizes(records: DataFrame) -> DataFrame:
    """Count the distinct `records` per `batch_id`."""
    return count_deliveries(records.filter("batch_id IS NOT NULL"), "batch_id")


def write_protocol(batch_size: Column) -> Column:
    return F.when(batch_size >= BULK_THRESHOLD, "copy").otherwise("insert")


def with_write_result(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `written_at` (the end time of the record's batch, if it succeeded) and `failed`.

    `failed` is null if the record has no batch or its batch is missing from the log.
    """
    succeeded = F.col("error_code").isNull()
    ended_at = clock.add_micros(F.col("started_at"), F.coalesce("latency_us", F.lit(0)))
    results = deduplicate_batches(
        batches,
        F.when(succeeded, ended_at).alias("written_at"),
        (~succeeded).alias("failed"),
    )
    return lookup_join(records, results, "batch_id")
