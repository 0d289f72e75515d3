"""Analyze how out-of-order and duplicate deliveries affect a writer that applies records in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_delete
from wakeline.operators.logs import deduplicate_deliveries
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.joins import lookup_join
from wakeline.plans.ordered import OrderedGroups, max_before
from wakeline.schemas import ARRIVAL_ORDER, EVENT_ORDER, MESSAGE_POSITION, SOURCE_ORDER


def classify_upserts(records: DataFrame, players: DataFrame) -> DataFrame:
    """Set `status` to inserted for the first delivery of an id not yet in the target, and updated otherwise."""
    inserts = (
        aggregate_by_text(
            records,
            ["id"],
            F.min_by("delivery_id", F.struct(*ARRIVAL_ORDER)).alias("delivery_id"),
        )
        .join(players, "id", "left_anti")
        .select("delivery_id", F.lit("inserted").alias("status"))
    )
    # Join on delivery_id rather than id to avoid skew from hot player keys.
    deliveries = deduplicate_deliveries(
        records, "id", "cdc_operation", "batch_id"
    ).join(inserts, "delivery_id", "left")
    return deliveries.fillna({"status": "updated"})


def find_late_records(records: DataFrame) -> DataFrame:
    """Return records that arrived after a newer change to the same player, with their event-time lag."""
    position = F.struct(*SOURCE_ORDER)
    rows = records.select("id", *ARRIVAL_ORDER, *SOURCE_ORDER)
    lag_seconds = clock.whole_seconds_between(
        F.col("cdc_timestamp"), F.col("newest.cdc_timestamp")
    )
    return (
        OrderedGroups(records, ["id"], ARRIVAL_ORDER)
        .scan_distinct(rows, newest=max_before(position))
        .filter(F.col("newest") > position)
        .select(
            "delivery_id",
            "id",
            "event_id",
            F.col("newest.event_id").alias("newer_event_id"),
            lag_seconds.alias("behind_seconds"),
        )
    )


def find_diverging_players(records: DataFrame) -> DataFrame:
    """Find players whose last arrival (`kept`) is not their latest event (`right`) and classify the effect."""
    values = F.struct("username", "level", "score").alias("values")
    record = F.struct("event_id", "cdc_timestamp", is_delete().alias("deleted"), values)
    expected, actual = F.col("right"), F.col("kept")
    effect = (
        F.when(expected["deleted"] & ~actual["deleted"], "resurrected")
        .when(actual["deleted"] & ~expected["deleted"], "wrongly_deleted")
        .when(expected["values"] != actual["values"], "stale_values")
        .otherwise("harmless")
    )
    latest_event, last_arrival = (
        F.max_by(record, F.struct(*order)) for order in (EVENT_ORDER, ARRIVAL_ORDER)
    )
    return (
        aggregate_by_text(
            records, ["id"], latest_event.alias("right"), last_arrival.alias("kept")
        )
        .filter(expected["event_id"] != actual["event_id"])
        .select(
            "id",
            expected["event_id"].alias("right_event_id"),
            actual["event_id"].alias("kept_event_id"),
            effect.alias("effect"),
            clock.whole_seconds_between(
                actual["cdc_timestamp"], expected["cdc_timestamp"]
            ).alias("behind_seconds"),
        )
    )


def find_duplicate_events(records: DataFrame) -> DataFrame:
    """Return events delivered more than once, with the `cause`: a reread message, a republished event, or both.

    A first pass over two columns finds the duplicates, so the distinct counts run only on their rows.
    """
    duplicate_events = (
        records.groupBy("event_id")
        .agg((F.min("delivery_id") < F.max("delivery_id")).alias("is_repeated"))
        .filter("is_repeated")
    )
    delivery_count = F.count_distinct("delivery_id")
    message_count = F.count_distinct(*MESSAGE_POSITION)
    cause = (
        F.when(message_count == 1, "reread")
        .when(message_count == delivery_count, "republished")
        .otherwise("both")
    )
    return (
        lookup_join(records, duplicate_events, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            delivery_count.alias("deliveries"),
            message_count.alias("messages"),
            cause.alias("cause"),
            F.count_distinct(
                F.struct("username", "level", "score", "updated_at")
            ).alias("payloads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
