"""Profile the schemaless source documents and check how they map to the fixed target schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.binding import let
from wakeline.functions.message_content import parse_message
from wakeline.functions.operations import is_delete
from wakeline.functions.strict_json import (
    VARIANT_MAP_TYPE,
    is_absent,
    json_type,
    parse_object,
    parse_with_numbers_as_strings,
)
from wakeline.operators.envelopes import with_event_header
from wakeline.operators.messages import VALID, field, payload, filter_by_route
from wakeline.plans.evaluation import with_column_once
from wakeline.plans.grouping import aggregate_by_text, build_bitmaps, bitmap_cardinality
from wakeline.schemas import MAPPED_FIELDS, MESSAGE_ORDER


def profile_fields(changes: DataFrame) -> DataFrame:
    """Return the document count, time range and `is_mapped` flag for each top-level field and JSON type.

    Numbers are classified as integer or float by their JSON literal. The parsed value is enough to tell
    them apart, except for numbers outside the 64-bit range, which are checked against the raw text.
    """
    value = F.col("value")
    text = F.col("full_document")
    spark_type = F.col("spark_type")
    literal = parse_with_numbers_as_strings(text).try_cast("map<string, string>")[
        F.col("field_name")
    ]
    field_type = (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "integer")
        .when(json_type(value) != "number", json_type(value))
        .when(
            (F.abs(value.try_cast("double")) < 2.0**63) | literal.rlike("[.eE]"),
            "float",
        )
        .otherwise("integer")
    )
    return (
        with_column_once(
            with_event_header(changes), "members", parse_object(text, VARIANT_MAP_TYPE)
        )
        .select("cluster_t", text, F.explode("members").alias("field_name", "value"))
        .withColumn("spark_type", F.schema_of_variant(value))
        .groupBy("field_name", field_type.alias("json_type"))
        .agg(
            F.count("*").alias("documents"),
            clock.from_seconds(F.min("cluster_t")).alias("first_seen"),
            clock.from_seconds(F.max("cluster_t")).alias("last_seen"),
        )
        .withColumn("is_mapped", F.col("field_name").isin(*MAPPED_FIELDS))
    )


def count_silent_defaults(messages: DataFrame) -> DataFrame:
    """For each mapped field, count the valid non-delete messages in which it is absent or unusable."""
    # Missing and empty fields look the same in the extracted content, so reparse messages with a blank field.
    has_blank = F.array_contains(F.array(*map(field, MAPPED_FIELDS)), "")
    missing_flags = let(
        parse_message(payload())["fields"],
        lambda fields: F.struct(
            *(is_absent(fields[name]).alias(name) for name in MAPPED_FIELDS)
        ),
    )
    unusable_checks = {
        "_id": field("_id") == "",
        "created_at": F.col("created_at").isNull(),
        "updated_at": F.col("updated_at").isNull(),
    }
    findings = {
        f"{name}_is": F.when(F.col("missing")[name], "absent").when(
            unusable_checks.get(name, F.lit(False)), "unusable"
        )
        for name in MAPPED_FIELDS
    }
    counts = [
        F.struct(
            F.lit(name).alias("field_name"),
            bitmap_cardinality().alias("messages"),
            *(
                bitmap_cardinality(F.col(f"{name}_is") == finding).alias(finding)
                for finding in ("absent", "unusable")
            ),
        )
        for name in MAPPED_FIELDS
    ]
    accepted = with_column_once(
        filter_by_route(messages, VALID).filter(~is_delete()),
        "missing",
        F.when(has_blank, missing_flags),
    )
    return (
        build_bitmaps(
            accepted.withColumns(findings), ["partition_id", *findings], "msg_offset"
        )
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )


def get_current_extra_fields(messages: DataFrame) -> DataFrame:
    """Return one row per non-null, unmapped field in the latest document of each non-deleted player."""
    latest_payload = F.max_by(
        F.when(~is_delete(), F.col("msg_value")), F.struct(*MESSAGE_ORDER)
    ).alias("msg_value")
    players = aggregate_by_text(
        filter_by_route(messages, VALID), ["id"], latest_payload
    )
    value = F.col("value")
    field_type = F.col("json_type")
    return (
        with_column_once(
            players,
            "members",
            parse_message(payload())["document"].try_cast(VARIANT_MAP_TYPE),
        )
        .select("id", F.explode("members").alias("field_name", "value"))
        .filter(~F.col("field_name").isin(*MAPPED_FIELDS) & ~is_absent(value))
        .withColumn("json_type", json_type(value))
        .select(
            "id",
            "field_name",
            field_type,
            F.when(
                field_type.isin("string", "boolean"), value.try_cast("string")
            ).alias("string_value"),
            F.when(field_type == "number", value.try_cast("double")).alias(
                "number_value"
            ),
            F.to_json(value).alias("value_json"),
        )
    )
