"""Apply-side message processing: validation, routing and conversion to typed records.

Messages are parsed in the read stage. Deduplication happens later, after the payload is dropped.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.message_content import (
    REJECTION_REASONS,
    CANONICAL_MESSAGE_PATTERN,
    get_content_field,
    parse_message,
    extract_content,
    parse_canonical,
)
from wakeline.functions.plain_json import matches_pattern
from wakeline.plans.evaluation import with_column_once
from wakeline.plans.grouping import aggregate_by_text, build_bitmaps, bitmap_cardinality
from wakeline.schemas import (
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    PLAYER_COLUMNS,
    ROW_OPERATIONS,
)

VALID, CONTROL, DEAD = "valid", "control", "dead"

RECORD_COLUMNS = ("event_id", *PLAYER_COLUMNS, "ordinal")


def payload() -> Column:
    return F.col("msg_value").cast("string")


def field(name: str) -> Column:
    """Return a field of a validated message as a string, or an empty string if it is missing."""
    return get_content_field(F.col("content"), name)


def validate(messages: DataFrame) -> DataFrame:
    """Parse each message into `content` and add the columns that `with_content` derives from it."""
    return with_content(
        messages,
        F.coalesce(
            parse_canonical(payload(), CANONICAL_MESSAGE_PATTERN),
            _parse_content_strictly(),
        ),
    )


def with_route(messages: DataFrame) -> DataFrame:
    """Add only `route` and `reason`. Cheaper than `validate` because messages in canonical format skip parsing."""
    content = F.when(
        ~matches_pattern(payload(), CANONICAL_MESSAGE_PATTERN),
        _parse_content_strictly(),
    )
    route = F.when(F.col("content").isNull(), VALID).otherwise(F.col("route"))
    return with_content(messages, content).select(
        *messages.columns, route.alias("route"), "reason"
    )


def with_content(df: DataFrame, content: Column) -> DataFrame:
    """Add `content`, its `route`, the dead-letter `reason`, the `RECORD_COLUMNS` and the namespace.

    Missing strings default to empty, missing numbers to 0, and unparseable timestamps to null. A document
    without an id falls back to its event id. The record columns of a dead-letter message are undefined.
    """
    return with_column_once(df, "content", content).withColumns(_derived_columns())


# These two functions are cached because their expressions are slow to build and every micro-batch needs them.
@cache
def _parse_content_strictly() -> Column:
    return extract_content(parse_message(payload()))


@cache
def _derived_columns() -> dict[str, Column]:
    is_rejected = field("reason") != ""

    def parse_number(name: str, data_type: str) -> Column:
        return F.when(is_rejected | (field(name) == ""), 0).otherwise(
            field(name).try_cast(data_type)
        )

    return {
        "route": F.when(is_rejected, DEAD)
        .when(field("operation").isin(*ROW_OPERATIONS), VALID)
        .otherwise(CONTROL),
        "reason": F.when(is_rejected, field("reason")),
        "event_id": field("event_id"),
        "id": F.when(field("_id") != "", field("_id")).otherwise(field("event_id")),
        "username": field("username"),
        "level": parse_number("level", "int"),
        "score": parse_number("score", "bigint"),
        "created_at": clock.parse_rfc3339(field("created_at")),
        "updated_at": clock.parse_rfc3339(field("updated_at")),
        "cdc_operation": field("operation"),
        "cdc_timestamp": clock.from_seconds(parse_number("seconds", "bigint")),
        "ordinal": parse_number("ordinal", "bigint"),
        "ns_database": field("database"),
        "ns_collection": field("collection"),
    }


def filter_by_route(messages: DataFrame, route: str) -> DataFrame:
    """Validate messages and return those assigned to `route`."""
    if route == VALID:
        validated = validate(messages)
    else:
        validated = with_content(
            messages.filter(~matches_pattern(payload(), CANONICAL_MESSAGE_PATTERN)),
            _parse_content_strictly(),
        )
    return validated.filter(F.col("route") == route)


def get_valid_records(messages: DataFrame) -> DataFrame:
    """Return the record and position of every valid message, without deduplicating."""
    return filter_by_route(messages, VALID).select(*MESSAGE_POSITION, *RECORD_COLUMNS)


def control_event_columns() -> list[Column]:
    """Return the output columns for a validated control event."""
    operation = F.col("cdc_operation").alias("operation_type")
    return [
        F.col("event_id"),
        operation,
        *map(F.col, ("ns_database", "ns_collection", "cdc_timestamp")),
    ]


def count_outcomes(messages: DataFrame, **group_keys: Column) -> DataFrame:
    """Count distinct messages per group, in total and by route and reason, and compute the dead-letter ratio."""
    outcome = F.col("outcome")
    outcomes = with_route(messages).withColumns(
        {"outcome": F.coalesce("reason", "route"), **group_keys}
    )
    return (
        build_bitmaps(
            outcomes,
            list(dict.fromkeys((*group_keys, "outcome", "partition_id"))),
            "msg_offset",
        )
        .groupBy(*group_keys)
        .agg(
            bitmap_cardinality().alias("messages"),
            *(
                bitmap_cardinality(outcome == name).alias(name)
                for name in (VALID, CONTROL, *REJECTION_REASONS)
            ),
            (
                bitmap_cardinality(outcome.isin(*REJECTION_REASONS))
                / bitmap_cardinality()
            ).alias("dead_share"),
        )
    )


def get_latest_message_per_player(messages: DataFrame) -> DataFrame:
    """Compact a topic to each player's latest valid message, keyed by player id and with its value unchanged.

    Counting distinct messages shuffles one row per message. Each message is therefore split into two rows first:
    its position, for the count, and its payload, which each task reduces to one per player before the shuffle.
    """
    message = F.struct(
        *MESSAGE_ORDER, "cdc_operation", "topic", "published_at", "msg_value"
    )
    for_count = F.col("for_count")
    split_rows = (
        filter_by_route(messages, VALID)
        .withColumn("for_count", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "position": F.when(for_count, F.struct(*MESSAGE_POSITION)),
                "kept": F.when(~for_count, message),
            }
        )
    )
    latest_message = F.max("kept").alias("kept")
    deduplicated = aggregate_by_text(split_rows, ["id", "position"], latest_message)
    return (
        aggregate_by_text(
            deduplicated,
            ["id"],
            latest_message,
            (F.count("position") - 1).alias("superseded"),
        )
        .select(F.col("id").cast("binary").alias("msg_key"), "kept.*", "superseded")
        .drop("cdc_timestamp", "ordinal")
    )
