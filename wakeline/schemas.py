"""Table schemas, related constants and schema validation.

All timestamps are timezone-naive UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_BYTES = BinaryType()
_TIME = TimestampNTZType()
_INT, _LONG = IntegerType(), LongType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PLAYER_FIELDS = dict(
    id=_TEXT,
    username=_TEXT,
    level=_INT,
    score=_LONG,
    created_at=_TIME,
    updated_at=_TIME,
)
_TARGET_ROW_FIELDS = dict(_PLAYER_FIELDS, cdc_operation=_TEXT, cdc_timestamp=_TIME)
_MESSAGE_FIELDS = dict(
    msg_offset=_LONG,
    partition_id=_LONG,
    topic=_TEXT,
    msg_key=_BYTES,
    msg_value=_BYTES,
    published_at=_TIME,
)

CHANGE_EVENTS = _struct(
    raw_id=_TEXT,
    operation_type=_TEXT,
    ns=_struct(db=_TEXT, coll=_TEXT),
    cluster_time=_struct(t=_LONG, i=_LONG),
    document_key=_TEXT,
    full_document=_TEXT,
)
RESUME_TOKENS = _struct(
    save_no=_LONG, saved_at=_TIME, cluster_t=_LONG, cluster_i=_LONG, event_id=_TEXT
)
CAPTURE_ATTEMPTS = _struct(
    call_id=_LONG,
    attempt_no=_INT,
    call_type=_TEXT,
    event_id=_TEXT,
    attempted_at=_TIME,
    error_code=_TEXT,
)
TOPIC_MESSAGES = _struct(**_MESSAGE_FIELDS)
DEAD_LETTERS = _struct(**_MESSAGE_FIELDS, reason=_TEXT)
CONTROL_EVENTS = _struct(
    partition_id=_LONG,
    msg_offset=_LONG,
    published_at=_TIME,
    event_id=_TEXT,
    operation_type=_TEXT,
    ns_database=_TEXT,
    ns_collection=_TEXT,
    cdc_timestamp=_TIME,
)
OFFSET_COMMITS = _struct(
    consumer_group=_TEXT, partition_id=_LONG, msg_offset=_LONG, committed_at=_TIME
)
STAGED_RECORDS = _struct(
    delivery_id=_LONG,
    **_TARGET_ROW_FIELDS,
    ordinal=_LONG,
    event_id=_TEXT,
    partition_id=_LONG,
    msg_offset=_LONG,
    received_at=_TIME,
    worker_id=_LONG,
    batch_id=_LONG,
)
BATCH_WRITES = _struct(
    batch_id=_LONG,
    worker_id=_LONG,
    started_at=_TIME,
    latency_us=_LONG,
    error_code=_TEXT,
)
PLAYERS = _struct(**_TARGET_ROW_FIELDS)
SOURCE_PLAYERS = _struct(**_PLAYER_FIELDS)
METRIC_SAMPLES = _struct(
    scraped_at=_TIME,
    job=_TEXT,
    instance=_TEXT,
    metric=_TEXT,
    le=_TEXT,
    reading=DoubleType(),
)

TABLES = {
    "change_events": CHANGE_EVENTS,
    "resume_tokens": RESUME_TOKENS,
    "capture_attempts": CAPTURE_ATTEMPTS,
    "topic_messages": TOPIC_MESSAGES,
    "offset_commits": OFFSET_COMMITS,
    "staged_records": STAGED_RECORDS,
    "batch_writes": BATCH_WRITES,
    "players": PLAYERS,
    "source_players": SOURCE_PLAYERS,
    "metric_samples": METRIC_SAMPLES,
}

PLAYER_COLUMNS = tuple(PLAYERS.names)

# Document fields mapped to the target. All other fields are dropped.
MAPPED_FIELDS = ("_id", "username", "level", "score", "created_at", "updated_at")

# Operations that change a row. Any other operation is a control event.
LIVE_OPERATIONS = ("insert", "update", "replace")
ROW_OPERATIONS = (*LIVE_OPERATIONS, "delete")

# Sort keys for a player's records. The first three use source event time and differ in their
# tie-breakers; the last two use arrival time and publish time.
SOURCE_ORDER = ("cdc_timestamp", "ordinal", "event_id")
EVENT_ORDER = (*SOURCE_ORDER, "delivery_id")
MESSAGE_ORDER = (*SOURCE_ORDER, "partition_id", "msg_offset")
ARRIVAL_ORDER = ("received_at", "delivery_id")
PUBLISH_ORDER = ("published_at", "partition_id", "msg_offset")

MESSAGE_POSITION = ("partition_id", "msg_offset")


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: StructType, label: str) -> None:
    """Validate that `df` has every column in `schema`, by name and type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{label}: {'; '.join(mismatches)}")
