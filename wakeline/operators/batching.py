"""Split records into write batches and analyze the contents of recorded batches."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.logs import deduplicate_batches, write_protocol
from wakeline.plans.evaluation import materialize
from wakeline.plans.grouping import build_bitmaps, bitmap_cardinality
from wakeline.plans.ordered import OrderedGroups, next_value, previous_value, row_number
from wakeline.schemas import ARRIVAL_ORDER, EVENT_ORDER

# A writer flushes when it reaches this record count or this interval has elapsed.
BATCH_SIZE = 1000
FLUSH_INTERVAL = timedelta(milliseconds=500)

_SLOT_KEY = ["worker_id", "slot"]


def batch_by_size(records: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Split each partition's records, in offset order, into batches of `size`; the last may be smaller."""
    partitions = OrderedGroups(records, ["partition_id"], ["msg_offset", "delivery_id"])
    return (
        partitions.scan_distinct(
            records.select("partition_id", "msg_offset", "delivery_id", "id"),
            place=row_number(),
        )
        .groupBy(
            "partition_id",
            (clock.floor_div(F.col("place") - 1, size) + 1).alias("batch_no"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("id").alias("ids"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def batch_by_time(
    records: DataFrame, interval: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Batch each worker's records into tumbling windows by arrival time, flushing at the end of each window."""
    flush_at = clock.add_micros(
        clock.period_start(F.col("received_at"), interval),
        clock.duration_micros(interval),
    )
    return (
        records.withColumn("flush_at", flush_at)
        .groupBy("worker_id", "flush_at")
        .agg(
            F.count_distinct("delivery_id").alias("records"),
            F.count_distinct("id").alias("ids"),
            clock.micros_between(F.min("received_at"), F.col("flush_at")).alias(
                "longest_wait_us"
            ),
        )
    )


def batch_by_size_or_time(
    records: DataFrame, size: int = BATCH_SIZE, interval: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Simulate workers that flush at `size` records, or on a timer tick at least `interval` after the last flush.

    A slot is the window between two ticks. A tick flushes the buffer unless the preceding slot had a
    size-triggered flush, so slots are independent except for the records such a slot carries over to the next.
    Once the carryover is known, a record's rank within its slot determines its batch. Most slots are
    low-volume and produce a single batch.
    """
    slot = clock.period_index(F.col("received_at"), interval)
    rows = records.select("worker_id", slot.alias("slot"), *ARRIVAL_ORDER)
    slots = materialize(_summarise_slots(rows, interval), "slots")
    # A slot can fill a batch only if it and the previous slot total `size` records, so one is at least half full.
    candidate_slots = slots.filter(F.col("records") * 2 >= size).select(
        "worker_id", F.explode(F.sequence("slot", F.col("slot") + 2)).alias("slot")
    )
    flushes = slots.drop("after_tick")
    if not candidate_slots.isEmpty():
        carryover = _compute_carryover(
            slots.join(candidate_slots, _SLOT_KEY, "left_semi"), size
        )
        candidate_rows = materialize(rows.join(carryover, _SLOT_KEY), "crowded-records")
        flushes = flushes.join(candidate_slots, _SLOT_KEY, "left_anti").unionByName(
            _batch_by_rank(candidate_rows, size)
        )

    is_full = F.col("records") == size
    slot_end = clock.from_micros((F.col("slot") + 1) * clock.duration_micros(interval))
    workers = OrderedGroups(
        slots.select("worker_id", "last.*"), ["worker_id"], ARRIVAL_ORDER
    )
    return workers.scan(
        flushes.select("*", "last.*").drop("last"), batch_no=row_number()
    ).select(
        "worker_id",
        "batch_no",
        F.when(is_full, F.col("received_at")).otherwise(slot_end).alias("flush_at"),
        F.when(is_full, "size").otherwise("time").alias("cause"),
        "records",
        F.col("first.delivery_id").alias("first_delivery_id"),
        F.col("delivery_id").alias("last_delivery_id"),
    )


def _summarise_slots(rows: DataFrame, interval: timedelta) -> DataFrame:
    """Return distinct `records` and `after_tick` counts and the `first` and `last` arrival per worker and slot."""
    is_after_tick = (
        F.pmod(
            clock.to_micros(F.col("received_at")),
            F.lit(clock.duration_micros(interval)),
        )
        > 0
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    flagged_rows = rows.withColumns(
        {"is_late": is_after_tick, "first": arrival, "last": arrival}
    )
    return (
        build_bitmaps(flagged_rows, [*_SLOT_KEY, "is_late"], "delivery_id", *bounds)
        .groupBy(*_SLOT_KEY)
        .agg(
            bitmap_cardinality().alias("records"),
            bitmap_cardinality(F.col("is_late")).alias("after_tick"),
            *bounds
        )
    )


def _batch_by_rank(rows: DataFrame, size: int) -> DataFrame:
    """Batch records by their rank within each slot. `rows` must include the `_compute_carryover` columns."""
    stays_buffered = F.col("rank") > F.col("flushed")
    arrival = F.struct(*ARRIVAL_ORDER)
    batch_index = clock.floor_div(F.col("inherited") + F.col("rank") - 1, size)
    return (
        OrderedGroups(rows, _SLOT_KEY, ARRIVAL_ORDER)
        .scan_distinct(rows, rank=row_number())
        .groupBy(
            "worker_id",
            F.when(stays_buffered, F.col("slot") + 1)
            .otherwise(F.col("slot"))
            .alias("slot"),
            F.when(stays_buffered, 0).otherwise(batch_index).alias("piece"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
        .drop("piece")
    )


def _compute_carryover(slots: DataFrame, size: int) -> DataFrame:
    """Count the records carried into each busy slot (`inherited`) and how many of its own were `flushed`.

    Carryover never crosses a low-volume slot, so each run of consecutive slots is processed independently.
    """

    def carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_slot_key, carryover = None, 0
        for batch in batches:
            inherited, flushed = [], []
            for worker, slot, record_count, after_tick in zip(
                *batch.to_pydict().values()
            ):
                inherited.append(carryover if (worker, slot) == next_slot_key else 0)
                remainder = (inherited[-1] + record_count) % size
                # If the last size-triggered flush came after the slot start, the next tick is too early to flush.
                next_slot_key = (worker, slot + 1)
                carryover = remainder if remainder < after_tick else 0
                flushed.append(record_count - carryover)
            yield pa.record_batch(
                [
                    batch["worker_id"],
                    batch["slot"],
                    pa.array(inherited, "int64"),
                    pa.array(flushed, "int64"),
                ],
                names=["worker_id", "slot", "inherited", "flushed"],
            )

    return (
        OrderedGroups(slots, ["worker_id"], ["slot"])
        .scan(slots.drop("first", "last"), place=row_number())
        .repartition("worker_id", F.col("slot") - F.col("place"))
        .sortWithinPartitions(*_SLOT_KEY)
        .select(*_SLOT_KEY, "records", "after_tick")
        .mapInArrow(
            carry_forward,
            "worker_id bigint, slot bigint, inherited bigint, flushed bigint",
        )
    )


def plan_protocols(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each batch's protocol (row-wise or bulk), whether duplicate ids would fail a bulk load, and its outcome."""
    outcome = (
        F.when(F.col("error_code").isNull(), "written")
        .otherwise("failed")
        .alias("outcome")
    )
    return (
        records.filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            F.count_distinct("delivery_id").alias("records"),
            F.count_distinct("id").alias("ids"),
        )
        .withColumn("protocol", write_protocol(F.col("records")))
        .withColumn("would_fail", F.expr("protocol = 'copy' AND ids < records"))
        .join(deduplicate_batches(batches, outcome), "batch_id", "left")
        .fillna({"outcome": "unknown"})
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find players with multiple records in one batch, the record to keep, and whether arrival order disagrees.

    A single sort makes duplicate rows and redeliveries adjacent. Only records with a preceding or following
    record in their group are aggregated.
    """
    rows = records.filter("batch_id IS NOT NULL").select(
        "batch_id", "id", "received_at", *EVENT_ORDER
    )
    event_id = F.col("event_id")
    latest_event = F.max(F.struct(*EVENT_ORDER))
    last_arrival = F.max_by(event_id, F.struct(*ARRIVAL_ORDER))
    return (
        OrderedGroups(rows, ["batch_id", "id"], ["event_id", "delivery_id"])
        .scan_distinct(
            rows, before=previous_value(event_id), after=next_value(event_id)
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .groupBy("batch_id", "id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~event_id.eqNullSafe(F.col("before"))).alias("events"),
            latest_event["delivery_id"].alias("keep_delivery_id"),
            (latest_event["event_id"] != last_arrival).alias("reordered"),
        )
    )
