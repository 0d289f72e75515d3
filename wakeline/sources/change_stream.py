"""MongoDB change stream source. Requires the MongoDB Spark connector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.positions import Position
from wakeline.settings import require_settings

# The connector serializes every field declared as a string to relaxed Extended JSON.
CONNECTOR_SCHEMA = """_id string, operationType string, ns struct<db: string, coll: string>,
    clusterTime string, documentKey string, fullDocument string"""

_EXTENDED_JSON_PATTERN = r'\{\s*"\$(?:oid|date)"\s*:\s*("[^"\\]*")\s*\}'


def stream_collection(
    spark: SparkSession,
    uri: str,
    database: str,
    collection: str,
    resume_position: Position | None = None,
) -> DataFrame:
    """Stream a collection's change events from now, or from `resume_position` truncated to the second."""
    options = build_connector_options(uri, database, collection, resume_position)
    return from_connector_rows(
        spark.readStream.format("mongodb")
        .schema(CONNECTOR_SCHEMA)
        .options(**options)
        .load()
    )


def build_connector_options(
    uri: str, database: str, collection: str, resume_position: Position | None
) -> dict[str, str]:
    require_settings(
        source_uri=uri, source_database=database, source_collection=collection
    )
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        # Include the full document in update events, not just the changed fields.
        "change.stream.lookup.full.document": "updateLookup",
    }
    if resume_position:
        options["change.stream.startup.mode"] = "timestamp"
        options["change.stream.startup.mode.timestamp.start.at.operation.time"] = str(
            resume_position.cluster_t
        )
    return options


def from_connector_rows(rows: DataFrame) -> DataFrame:
    """Convert connector rows to the `CHANGE_EVENTS` schema."""
    cluster_time = F.from_json(
        "clusterTime", "`$timestamp` struct<t: bigint, i: bigint>"
    )["$timestamp"]
    return rows.select(
        F.col("_id").alias("raw_id"),
        F.col("operationType").alias("operation_type"),
        "ns",
        cluster_time.alias("cluster_time"),
        _unwrap_extended_json(F.col("documentKey")).alias("document_key"),
        _unwrap_extended_json(F.col("fullDocument")).alias("full_document"),
    )


def _unwrap_extended_json(document: Column) -> Column:
    """Unwrap `$oid` and `$date` values into the plain strings used in envelopes."""
    return F.regexp_replace(document, _EXTENDED_JSON_PATTERN, "$1")
