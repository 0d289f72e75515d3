"""Read archived change events stored as JSON Lines with the original source field names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import message_content
from wakeline.functions.binding import let
from wakeline.functions.message_content import (
    CLUSTER_TIME_PATTERN,
    OPERATION_PATTERN,
    documents_pattern,
    namespace_pattern,
)
from wakeline.functions.plain_json import RAW_EVENT_ID_PATTERN
from wakeline.functions.strict_json import (
    is_absent,
    get_member,
    parse_object,
    variant_struct_schema,
    string_value,
)

# Parse fields as variants so that their JSON types can be validated instead of coerced.
LINE_SCHEMA = """struct<_id: variant, operationType: variant, ns: struct<db: variant, coll: variant>,
    clusterTime: variant, documentKey: variant, fullDocument: variant>"""

_CANONICAL_LINE_PATTERN = (
    rf'\{{"_id":{RAW_EVENT_ID_PATTERN},"operationType":{OPERATION_PATTERN},"ns":{namespace_pattern("db", "coll")},'
    rf'"clusterTime":{CLUSTER_TIME_PATTERN},{documents_pattern("documentKey", "fullDocument")}\}}'
)


def read_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each non-blank `line` and its `file_name` from `archive_dir`. Files may be compressed.

    Spark's JSON reader accepts duplicate keys and trailing text, so parsing is left to `parse_line_content`.
    """
    lines = (
        spark.read.schema("line string")
        .text(str(archive_dir))
        .filter("trim(line) != ''")
    )
    return lines.select("line", F.col("_metadata.file_path").alias("file_name"))


def parse_line_content(line: Column) -> Column:
    """Parse a line into the message content the capture job would publish, or null if it is malformed.

    A valid line is a single strict JSON object matching `LINE_SCHEMA` whose documents are objects or missing.
    """
    return F.coalesce(
        message_content.parse_canonical(line, _CANONICAL_LINE_PATTERN),
        let(parse_object(line, LINE_SCHEMA), _build_message_content),
    )


def _build_message_content(event: Column) -> Column:
    raw_id = event["_id"]
    key = event["documentKey"]
    document = event["fullDocument"]
    event_id = F.coalesce(
        string_value(get_member(raw_id, "$oid")),
        string_value(get_member(raw_id, "_data")),
        raw_id.try_cast("string"),
    )
    namespace = F.struct(
        event["ns"]["db"].alias("database"), event["ns"]["coll"].alias("collection")
    )
    envelope = F.struct(
        event_id.cast("variant").alias("id"),
        event["operationType"].alias("operation_type"),
        F.to_variant_object(namespace).alias("namespace"),
        key.alias("document_key"),
        document.alias("full_document"),
        event["clusterTime"].alias("cluster_time"),
    )
    key_is_valid, document_is_valid = (
        is_absent(value) | value.try_cast(variant_struct_schema("_id")).isNotNull()
        for value in (key, document)
    )
    content = message_content.extract_content(
        message_content.extract_envelope_parts(envelope)
    )
    return F.when(event.isNotNull() & key_is_valid & document_is_valid, content)
