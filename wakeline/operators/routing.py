"""Load statistics and record routing for parallel writers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.logs import count_deliveries
from wakeline.plans.evaluation import materialize
from wakeline.plans.grouping import count_distinct_longs
from wakeline.plans.ordered import OrderedGroups, row_number
from wakeline.schemas import EVENT_ORDER

# The default number of parallel writers.
WORKER_COUNT = 10

# Players are assigned to lanes by hash bucket, so the routing table has at most this many rows.
_ROUTING_BUCKETS = 4096


def worker_loads(records: DataFrame) -> DataFrame:
    """Return each worker's record, batch, player and shared player counts, and its load relative to the mean."""
    is_shared = F.count("*").over(Window.partitionBy("id")) > 1
    player_counts = (
        count_deliveries(records, "worker_id", "id")
        .withColumn("is_shared", is_shared)
        .groupBy("worker_id")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("ids"),
            F.count_if("is_shared").alias("shared_ids"),
        )
    )
    batch_counts = count_distinct_longs(records, ["worker_id"], "batch_id", "batches")
    worker_stats = materialize(
        player_counts.join(batch_counts, "worker_id"), "worker-loads"
    )
    load_ratio = F.col("records") / worker_stats.select(F.avg("records")).scalar()
    return worker_stats.select(
        "worker_id",
        "records",
        "batches",
        "ids",
        "shared_ids",
        load_ratio.alias("load_ratio"),
    )


def assign_player_lanes(records: DataFrame, num_lanes: int = WORKER_COUNT) -> DataFrame:
    """Assign each delivery its player's writer `lane` and a per-player `seq_no` in event order.

    Plain hash partitioning can put several hot keys in one lane. Instead, hash buckets are split into contiguous
    ranges by cumulative load, so a lane exceeds the mean load by less than one bucket.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(_ROUTING_BUCKETS))
    lane = F.expr(
        f"(sum(records) OVER (ORDER BY bucket) - records) * {int(num_lanes)} DIV sum(records) OVER ()"
    )
    routing_table = count_deliveries(records, bucket=bucket).select(
        "bucket", lane.cast("int").alias("lane")
    )
    return (
        OrderedGroups(records, ["id"], EVENT_ORDER)
        .scan_distinct(records, seq_no=row_number())
        .withColumn("bucket", bucket)
        .join(F.broadcast(routing_table), "bucket")
        .select(*records.columns, "lane", "seq_no")
    )
