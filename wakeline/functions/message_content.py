"""Parse and validate message content: field values as strings, plus the first rejection reason.

Content is an array of strings, accessed with `get_content_field`. Missing or null fields become empty strings.
Messages in the canonical format are parsed with a single regex; all others fall back to the strict parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.plain_json import (
    ASCII_PATTERN,
    CLOCK_VALUE_PATTERN,
    DOCUMENT_KEY_PATTERN,
    PLAYER_DOCUMENT_PATTERN,
    extract_groups,
)
from wakeline.functions.strict_json import (
    is_absent,
    is_long_or_absent,
    is_string_or_absent,
    let,
    get_member,
    parse_object,
    variant_struct_schema,
    string_value,
)
from wakeline.schemas import MAPPED_FIELDS, ROW_OPERATIONS

# Rejection reasons, in the order they are checked.
REJECTION_REASONS = (
    "bad_envelope",
    "missing_event_id",
    "missing_operation",
    "bad_document",
    "level_out_of_range",
)

# Maps each content field to the regex capture groups that can supply its value.
_FIELD_CAPTURE_GROUPS = {
    "event_id": ["event"],
    "operation": ["operation"],
    "database": ["database"],
    "collection": ["collection"],
    "seconds": ["seconds"],
    "ordinal": ["ordinal"],
    "_id": ["id", "key"],
    "username": ["username"],
    "level": ["level"],
    "score": ["score"],
    "created_at": ["created"],
    "updated_at": ["updated"],
    "reason": [],
}

_ENVELOPE_SCHEMA = variant_struct_schema(
    "id", "operation_type", "namespace", "document_key", "full_document", "cluster_time"
)
_UINT32_RANGE = (0, 2**32 - 1)
_INT32_RANGE = (-(2**31), 2**31 - 1)

OPERATION_PATTERN = (
    rf'"(?<operation>{"|".join(ROW_OPERATIONS)})"(?<deleted>(?<="delete"))?+'
)
CLUSTER_TIME_PATTERN = rf'\{{"T":(?<seconds>{CLOCK_VALUE_PATTERN}),"I":(?<ordinal>{CLOCK_VALUE_PATTERN})\}}'


def namespace_pattern(database_field: str, collection_field: str) -> str:
    return rf'\{{"{database_field}":"(?<database>{ASCII_PATTERN})?","{collection_field}":"(?<collection>{ASCII_PATTERN})?"\}}'


def documents_pattern(key_field: str, document_field: str) -> str:
    """Build a regex for a key followed by either a player document (non-deletes only) or a null document."""
    with_player = rf'(?!\k<deleted>){DOCUMENT_KEY_PATTERN},"{document_field}":{PLAYER_DOCUMENT_PATTERN}'
    return rf'"{key_field}":(?:{with_player}|\{{"_id": ?"(?<key>{ASCII_PATTERN})"\}},"{document_field}":null)'


# Every message that matches this pattern is valid.
CANONICAL_MESSAGE_PATTERN = (
    rf'\{{"id":"(?<event>{ASCII_PATTERN})","operation_type":{OPERATION_PATTERN},'
    rf'"namespace":{namespace_pattern("database", "collection")},'
    rf'{documents_pattern("document_key", "full_document")},"cluster_time":{CLUSTER_TIME_PATTERN}\}}'
)


def get_content_field(content: Column, name: str) -> Column:
    return content[list(_FIELD_CAPTURE_GROUPS).index(name)]


def parse_canonical(text: Column, pattern: str) -> Column:
    """Extract the content array from `text`, or return null if it does not match `pattern`."""
    return extract_groups(text, pattern, list(_FIELD_CAPTURE_GROUPS.values()))


def parse_message(text: Column) -> Column:
    """Parse a message into its parts with the strict parser. The envelope is null unless it is a JSON object."""
    return extract_envelope_parts(parse_object(text, _ENVELOPE_SCHEMA))


def extract_envelope_parts(envelope: Column) -> Column:
    """Return a struct of the `envelope`, the player `document`, its mapped `fields` and the cluster time (`clock`).

    Values remain variants so that their JSON types can be validated rather than coerced.
    """

    def build_parts(parsed: Column) -> Column:
        document = F.when(uses_document_key(parsed), parsed["document_key"]).otherwise(
            parsed["full_document"]
        )
        return F.struct(
            parsed.alias("envelope"),
            document.alias("document"),
            document.try_cast(variant_struct_schema(*MAPPED_FIELDS)).alias("fields"),
            parsed["cluster_time"]
            .try_cast(variant_struct_schema("T", "I"))
            .alias("clock"),
        )

    return let(envelope, build_parts)


def uses_document_key(envelope: Column) -> Column:
    """Check whether to read the player from the document key: for deletes, or if the full document is missing."""
    return envelope["operation_type"].try_cast("string").eqNullSafe(
        "delete"
    ) | is_absent(envelope["full_document"])


def extract_content(parts: Column) -> Column:
    """Build the validated content array from the output of `extract_envelope_parts`."""
    return let(parts, _build_validated_content)


def _build_validated_content(parts: Column) -> Column:
    envelope = parts["envelope"]
    fields = parts["fields"]
    cluster_time = parts["clock"]
    variants = {
        "event_id": envelope["id"],
        "operation": envelope["operation_type"],
        "seconds": cluster_time["T"],
        "ordinal": cluster_time["I"],
        **{name: fields[name] for name in MAPPED_FIELDS},
    }
    strings = {name: value.try_cast("string") for name, value in variants.items()}
    strings |= {
        name: string_value(get_member(envelope["namespace"], name))
        for name in ("database", "collection")
    }
    strings = {name: F.coalesce(text, F.lit("")) for name, text in strings.items()}

    def is_valid_integer(name: str, bounds: tuple[int, int]) -> Column:
        number = F.coalesce(variants[name].try_cast("bigint"), F.lit(0))
        return is_long_or_absent(variants[name]) & number.between(*bounds)

    validation_rules = {
        "bad_envelope": envelope.isNotNull()
        & is_string_or_absent(variants["event_id"])
        & is_string_or_absent(variants["operation"])
        & (cluster_time.isNotNull() | is_absent(envelope["cluster_time"]))
        & is_valid_integer("seconds", _UINT32_RANGE)
        & is_valid_integer("ordinal", _UINT32_RANGE),
        "missing_event_id": strings["event_id"] != "",
        "missing_operation": strings["operation"] != "",
        "bad_document": (fields.isNotNull() | is_absent(parts["document"]))
        & is_string_or_absent(variants["_id"])
        & is_string_or_absent(variants["username"])
        & is_long_or_absent(variants["level"])
        & is_long_or_absent(variants["score"]),
        "level_out_of_range": is_valid_integer("level", _INT32_RANGE),
    }
    strings["reason"] = F.coalesce(
        *(F.when(~validation_rules[name], name) for name in REJECTION_REASONS),
        F.lit(""),
    )
    return F.array(*(strings[name] for name in _FIELD_CAPTURE_GROUPS))
