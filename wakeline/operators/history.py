"""Per-player change history in event order: versions, before/after images, and lifecycle violations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.operations import is_delete
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.ordered import OrderedGroups, next_value, previous_value, row_number
from wakeline.schemas import EVENT_ORDER

_VALUE_COLUMNS = ("username", "level", "score")


def _build_timelines(records: DataFrame) -> OrderedGroups:
    return OrderedGroups(records, ["id"], EVENT_ORDER)


def _deduplicate_events(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest delivery for each player and event."""
    latest = F.max(F.struct("cdc_timestamp", "ordinal", "delivery_id", *columns)).alias(
        "last"
    )
    return aggregate_by_text(records, ["id", "event_id"], latest).select(
        "id", "event_id", "last.*"
    )


def _prepend_target_rows(changes: DataFrame, players: DataFrame) -> DataFrame:
    """Union the changes with each player's target row, which has a null position and therefore sorts first."""
    shared_columns = [
        name
        for name in players.columns
        if name in changes.columns and name not in EVENT_ORDER
    ]
    return changes.unionByName(
        players.select(*shared_columns), allowMissingColumns=True
    )


def _get_events_with_before_image(
    records: DataFrame, players: DataFrame, image: Column, *columns: str
) -> DataFrame:
    """Return each event with `before`: the `image` of the player's previous event, falling back to its target row."""
    timeline = _prepend_target_rows(_deduplicate_events(records, *columns), players)
    return (
        _build_timelines(records)
        .scan(timeline, before=previous_value(image))
        .filter("delivery_id IS NOT NULL")
    )


def _classify_transition(
    live_before: Column, live_after: Column, has_changed: Column
) -> Column:
    return (
        F.when(live_before & live_after & has_changed, "update")
        .when(live_before & ~live_after, "delete")
        .when(~live_before & live_after, "insert")
        .otherwise("none")
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per player version, valid from one change until the next."""
    timelines = _build_timelines(records)
    tracked = F.struct(*_VALUE_COLUMNS, "is_deleted")
    rows = records.select(
        "id", *EVENT_ORDER, *_VALUE_COLUMNS, is_delete().alias("is_deleted")
    )
    changes = timelines.scan_distinct(rows, before=previous_value(tracked)).filter(
        ~tracked.eqNullSafe(F.col("before"))
    )
    versions = timelines.scan(
        changes, version_no=row_number(), valid_to=next_value(F.col("cdc_timestamp"))
    )
    valid_from = F.col("cdc_timestamp").alias("valid_from")
    return versions.select(
        "id",
        "version_no",
        "event_id",
        *_VALUE_COLUMNS,
        "is_deleted",
        valid_from,
        "valid_to",
    )


def build_change_images(records: DataFrame, players: DataFrame) -> DataFrame:
    """Return the before and after images of each event. An image is null if the player is deleted or unknown."""
    image = F.struct(F.when(~is_delete(), F.struct(*_VALUE_COLUMNS)).alias("live"))
    events = _get_events_with_before_image(
        records, players, image, "cdc_operation", *_VALUE_COLUMNS
    )
    old, new = F.col("before.live"), image["live"]
    return events.select(
        "id",
        "event_id",
        "cdc_timestamp",
        _classify_transition(old.isNotNull(), new.isNotNull(), old != new).alias(
            "change_type"
        ),
        *(old[name].alias(f"old_{name}") for name in _VALUE_COLUMNS),
        *(new[name].alias(f"new_{name}") for name in _VALUE_COLUMNS),
    )


def find_lifecycle_violations(records: DataFrame, players: DataFrame) -> DataFrame:
    """Find inserts of a live player, and updates, replaces and deletes of a deleted or unknown player."""
    state = F.when(is_delete(), "deleted").otherwise("live")
    operation = F.col("cdc_operation")
    is_violation = F.when(
        F.col("prior_state") == "live", operation == "insert"
    ).otherwise(operation.isin("update", "replace", "delete"))
    return (
        _get_events_with_before_image(records, players, state, "cdc_operation")
        .withColumn("prior_state", F.coalesce("before", F.lit("unknown")))
        .filter(is_violation)
        .select("id", "event_id", operation, "cdc_timestamp", "prior_state")
    )


def forward_fill_updates(records: DataFrame, players: DataFrame) -> DataFrame:
    """Forward-fill the last known values into each update that has no document. A delete resets the fill."""
    is_blank = F.expr(
        "cdc_operation = 'update' AND username = '' AND level = 0 AND score = 0 AND updated_at IS NULL"
    )
    rows = records.select(
        "id", *EVENT_ORDER, "cdc_operation", *_VALUE_COLUMNS, is_blank.alias("is_blank")
    )
    origin = (
        F.when(is_delete(), "none")
        .when(F.col("delivery_id").isNull(), "target")
        .otherwise("record")
    )
    fill_source = F.struct(
        origin.alias("origin"),
        F.when(~is_delete(), F.struct(*_VALUE_COLUMNS)).alias("values"),
    )
    non_blank_source = F.when(F.col("is_blank"), None).otherwise(fill_source)
    return (
        _build_timelines(records)
        .scan_distinct(
            _prepend_target_rows(rows, players), before=previous_value(non_blank_source)
        )
        .filter("is_blank")
        .select(
            "delivery_id",
            "id",
            "event_id",
            F.coalesce("before.origin", F.lit("none")).alias("filled_from"),
            "before.values.*",
        )
    )


def compute_daily_net_changes(records: DataFrame, players: DataFrame) -> DataFrame:
    """Compute one net change per player and day. Pre-aggregating by day keeps hot keys from skewing the window."""
    daily_states = aggregate_by_text(
        records.withColumn("change_day", F.col("cdc_timestamp").cast("date")),
        ["id", "change_day"],
        F.max(
            F.struct(*EVENT_ORDER, (~is_delete()).alias("live"), *_VALUE_COLUMNS)
        ).alias("last"),
        F.count_distinct("event_id").alias("events"),
    ).join(players.select("id", (~is_delete()).alias("live_in_target")), "id", "left")
    live_after = F.col("last.live")
    previous_live = F.lag(live_after).over(
        Window.partitionBy("id").orderBy("change_day")
    )
    live_before = F.coalesce(previous_live, "live_in_target", F.lit(False))
    return daily_states.select(
        "id",
        "change_day",
        _classify_transition(live_before, live_after, F.lit(True)).alias(
            "net_operation"
        ),
        *(f"last.{name}" for name in _VALUE_COLUMNS),
        "events",
    )
