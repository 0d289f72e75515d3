"""Queries that analyze write batching, worker load and write conflicts."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import exports
from wakeline.operators import batching, conflicts, routing
from wakeline.sources.tables import read_table, read_tables
from wakeline.workspace import new_temp_path


def microbatch_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each partition's records into batches of the default size.

    Reports the distinct players per batch, which shows how much deduplication would save.
    """
    return batching.batch_by_size(read_table(spark, data_dir, "staged_records"))


def microbatch_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each worker's records by the default flush interval.

    Shows how full the batches get and how long their first record waits.
    """
    return batching.batch_by_time(read_table(spark, data_dir, "staged_records"))


def microbatch_size_or_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each worker's records, flushing when the batch is full or the interval has elapsed.

    Shows which limit triggers the flushes, to help with tuning.
    """
    return batching.batch_by_size_or_time(read_table(spark, data_dir, "staged_records"))


def batch_protocol_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose row-wise or bulk writes for each recorded batch, and flag duplicate keys that would break a bulk load.

    The database rejects an upsert statement that affects the same row twice.
    """
    return batching.plan_protocols(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )


def batch_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players that occur more than once in a batch, and the record to keep for each.

    `reordered` flags those for which row-by-row writes would apply the wrong event last.
    """
    return batching.find_key_collisions(read_table(spark, data_dir, "staged_records"))


def worker_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load distribution across workers and how many players they share.

    Changes to a player handled by multiple workers can be applied out of order.
    """
    return routing.worker_loads(read_table(spark, data_dir, "staged_records"))


def key_affine_routing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Partition records by player into balanced writer lanes, and store them in event order.

    With one writer per lane, a player's changes stay in order and writers do not block each other.
    """
    folder = work_dir or new_temp_path(spark, "lanes")
    lanes = exports.export_lanes(read_table(spark, data_dir, "staged_records"), folder)
    return lanes.select("delivery_id", "id", "lane", "seq_no")


def concurrent_batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of batches that wrote the same player concurrently.

    Each pair implies a lock wait, and a pair that shares multiple players can deadlock.
    """
    return conflicts.find_conflicting_pairs(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )


def batch_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches into connected components linked by concurrent writes to the same players.

    The largest groups indicate the worst lock contention.
    """
    return conflicts.find_conflict_groups(
        *read_tables(spark, data_dir, "staged_records", "batch_writes")
    )
