"""Reference implementation of message validation using Python's JSON parser, for comparison with the Spark version."""

import json
import re
from datetime import datetime, timedelta, timezone

from tests.support.rows import EPOCH

_RFC3339_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def parse_strict_object(raw: bytes | None) -> dict | None:
    try:
        value = json.loads(
            (raw or b"").decode(),
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=int,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def select_document(envelope: dict) -> object:
    use_document_key = (
        envelope.get("operation_type") == "delete"
        or envelope.get("full_document") is None
    )
    return envelope.get("document_key" if use_document_key else "full_document")


def _has_type(expected_type: type, *values: object) -> bool:
    return all(value is None or type(value) is expected_type for value in values)


def _is_int_in_range(min_inclusive: int, max_exclusive: int, *values: object) -> bool:
    return _has_type(int, *values) and all(
        min_inclusive <= (value or 0) < max_exclusive for value in values
    )


def get_rejection_reason(envelope: dict | None) -> str | None:
    if envelope is None or not _has_type(dict, envelope.get("cluster_time")):
        return "bad_envelope"
    event_id = envelope.get("id")
    operation = envelope.get("operation_type")
    cluster_time = envelope.get("cluster_time") or {}
    if not _has_type(str, event_id, operation) or not _is_int_in_range(
        0, 2**32, cluster_time.get("T"), cluster_time.get("I")
    ):
        return "bad_envelope"
    if not event_id:
        return "missing_event_id"
    if not operation:
        return "missing_operation"
    if not _has_type(dict, select_document(envelope)):
        return "bad_document"
    get_field = (select_document(envelope) or {}).get
    if not _has_type(str, get_field("_id"), get_field("username")):
        return "bad_document"
    if not _is_int_in_range(-(2**63), 2**63, get_field("level"), get_field("score")):
        return "bad_document"
    return (
        None
        if _is_int_in_range(-(2**31), 2**31, get_field("level"))
        else "level_out_of_range"
    )


def parse_timestamp(text: object) -> datetime | None:
    if not isinstance(text, str) or not _RFC3339_PATTERN.fullmatch(text):
        return None
    try:
        return (
            datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
        )
    except (ValueError, OverflowError):
        return None


def envelope_to_record(envelope: dict) -> dict:
    get_field = (select_document(envelope) or {}).get
    get_cluster_time = (envelope.get("cluster_time") or {}).get
    return {
        "event_id": envelope["id"],
        "id": get_field("_id") or envelope["id"],
        "username": get_field("username") or "",
        "level": get_field("level") or 0,
        "score": get_field("score") or 0,
        "created_at": parse_timestamp(get_field("created_at")),
        "updated_at": parse_timestamp(get_field("updated_at")),
        "cdc_operation": envelope["operation_type"],
        "cdc_timestamp": EPOCH + timedelta(seconds=get_cluster_time("T") or 0),
        "ordinal": get_cluster_time("I") or 0,
    }
