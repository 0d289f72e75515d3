"""Capture stage: convert raw change events to envelopes and serialize them as messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.plain_json import (
    DOCUMENT_KEY_PATTERN,
    PLAYER_DOCUMENT_PATTERN,
    RAW_EVENT_ID_PATTERN,
    matches_pattern,
    extract_string_value,
)
from wakeline.functions.strict_json import is_object, get_member, string_value
from wakeline.plans.evaluation import with_column_once

_MESSAGE_SCHEMA = """operation_type string, namespace struct<database: string, collection: string>,
    cluster_time struct<T: bigint, I: bigint>, document_key string, full_document map<string, string>"""


def _first_string(text: Column, fast_path_pattern: str, *field_names: str) -> Column:
    """Return the first string value among `field_names`, or null if `text` is not a JSON object."""
    strings = (
        string_value(get_member(F.try_parse_json(text), name)) for name in field_names
    )
    return F.when(
        matches_pattern(text, fast_path_pattern), extract_string_value(text)
    ).when(is_object(text), F.coalesce(*strings))


def document_id(key_column: str) -> Column:
    return _first_string(F.col(key_column), DOCUMENT_KEY_PATTERN, "_id")


def _is_null_or_json_object(document: Column, fast_path_pattern: str) -> Column:
    return (
        document.isNull()
        | matches_pattern(document, fast_path_pattern)
        | is_object(document)
    )


@cache
def _header_columns() -> dict[str, Column]:
    raw_id = F.col("raw_id")
    return {
        "event_id": F.coalesce(
            _first_string(raw_id, RAW_EVENT_ID_PATTERN, "$oid", "_data"), raw_id
        ),
        "ns_database": F.coalesce("ns.db", F.lit("")),
        "ns_collection": F.coalesce("ns.coll", F.lit("")),
        "cluster_t": F.coalesce("cluster_time.t", F.lit(0)),
        "cluster_i": F.coalesce("cluster_time.i", F.lit(0)),
    }


def with_event_header(changes: DataFrame) -> DataFrame:
    """Add `event_id`, `ns_database`, `ns_collection`, `cluster_t` and `cluster_i`, defaulting to "" or 0.

    The event id is the `$oid` string in `raw_id`, falling back to its `_data` string and then to `raw_id` itself.
    """
    return changes.withColumns(_header_columns())


def to_envelopes(changes: DataFrame) -> DataFrame:
    """Add the header columns and `decodable`, true if the key and document are each null or a single JSON object."""
    is_decodable = _is_null_or_json_object(
        F.col("document_key"), DOCUMENT_KEY_PATTERN
    ) & _is_null_or_json_object(F.col("full_document"), PLAYER_DOCUMENT_PATTERN)
    return with_event_header(with_column_once(changes, "decodable", is_decodable))


def describe_events(changes: DataFrame) -> DataFrame:
    """Return each decodable event's header, the string `_id` of its key, and its document's field count."""
    return (
        to_envelopes(changes)
        .filter("decodable")
        .select(
            "raw_id",
            "event_id",
            "operation_type",
            "ns_database",
            "ns_collection",
            "cluster_t",
            "cluster_i",
            document_id("document_key").alias("document_id"),
            F.array_size(F.json_object_keys("full_document")).alias("document_fields"),
        )
    )


def to_messages(envelopes: DataFrame, key_by_player: bool = False) -> DataFrame:
    """Serialize decodable envelopes to `msg_key` and `msg_value`.

    The key defaults to the event id, which spreads even a hot player's events across all broker partitions.
    `key_by_player` routes each player to a single partition instead. Documents are embedded as raw text,
    because parsing and reserializing them would turn 5.0 into 5.
    """
    key = (
        F.coalesce(document_id("document_key"), "event_id")
        if key_by_player
        else F.col("event_id")
    )
    namespace = F.struct(
        F.col("ns_database").alias("database"),
        F.col("ns_collection").alias("collection"),
    )
    header = F.struct(
        F.col("event_id").alias("id"), "operation_type", namespace.alias("namespace")
    )
    value = F.concat(
        F.left("_header", F.length("_header") - 1),
        F.lit(',"document_key":'),
        F.coalesce("document_key", F.lit("null")),
        F.lit(',"full_document":'),
        F.coalesce("full_document", F.lit("null")),
        F.lit(',"cluster_time":{"T":'),
        "cluster_t",
        F.lit(',"I":'),
        "cluster_i",
        F.lit("}}"),
    )
    return envelopes.withColumn(
        "_header", F.to_json(header, {"ignoreNullFields": "false"})
    ).select(
        key.cast("binary").alias("msg_key"), value.cast("binary").alias("msg_value")
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Decode well-formed messages into key and value strings and envelope fields; the inverse of `to_messages`."""
    value = F.col("msg_value").cast("string")
    return with_column_once(
        messages, "envelope", F.from_json(value, _MESSAGE_SCHEMA)
    ).select(
        F.col("msg_key").cast("string"),
        value,
        "envelope.operation_type",
        F.col("envelope.namespace.database").alias("ns_database"),
        F.col("envelope.namespace.collection").alias("ns_collection"),
        F.col("envelope.cluster_time.T").alias("cluster_t"),
        F.col("envelope.cluster_time.I").alias("cluster_i"),
        document_id("envelope.document_key").alias("document_id"),
        F.array_size(F.map_keys("envelope.full_document")).alias("document_fields"),
    )


def count_operations(changes: DataFrame) -> DataFrame:
    """Count events, distinct document keys and events without a document, per day, namespace and operation."""
    event_day = clock.from_seconds(F.col("cluster_t")).cast("date").alias("event_day")
    return (
        with_event_header(changes)
        .groupBy(event_day, "ns_database", "ns_collection", "operation_type")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("document_key").alias("document_keys"),
            F.count_if(F.col("full_document").isNull()).alias("without_document"),
        )
    )
