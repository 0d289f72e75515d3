"""Dead-letter handling: retain rejected messages, repair them, and diagnose why they failed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import let
from wakeline.functions.message_content import (
    parse_message,
    extract_content,
    uses_document_key,
)
from wakeline.functions.strict_json import (
    is_absent,
    json_type,
    get_member,
    starts_with_brace,
    parse_with_numbers_as_strings,
    string_value,
    parse_exact_long,
)
from wakeline.operators.messages import (
    DEAD,
    RECORD_COLUMNS,
    VALID,
    payload,
    filter_by_route,
    with_content,
)
from wakeline.plans.evaluation import materialize
from wakeline.plans.joins import lookup_join
from wakeline.schemas import DEAD_LETTERS, MESSAGE_POSITION

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_NUMERIC_FIELDS = ("level", "score")
_PLAIN_TEXT_PREFIX = "plain text like: "


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return dead-lettered messages with their rejection reason, preserving the original key and payload bytes."""
    return filter_by_route(messages, DEAD).select(*DEAD_LETTERS.names)


def repair_numbers(messages: DataFrame) -> DataFrame:
    """Revalidate `bad_document` messages after coercing level and score values such as "5" and 5.0 to 5.

    Returns one row per distinct dead letter with its columns, a `recovered` flag, and the record columns,
    which are null unless the repair made the message valid.
    """
    rejected = (
        dead_letters(messages).filter(F.col("reason") == "bad_document").distinct()
    )
    is_recovered = F.col("route") == VALID
    return (
        with_content(
            rejected,
            extract_content(let(parse_message(payload()), _coerce_integer_fields)),
        )
        .withColumn("reason", F.lit("bad_document"))
        .select(
            *DEAD_LETTERS.names,
            is_recovered.alias("recovered"),
            *(F.when(is_recovered, F.col(name)).alias(name) for name in RECORD_COLUMNS),
        )
    )


def _coerce_integer_fields(parts: Column) -> Column:
    """Coerce level and score in a parsed message to integers where the JSON literal represents one exactly."""
    raw_envelope = parse_with_numbers_as_strings(payload())
    document = F.when(
        uses_document_key(parts["envelope"]), get_member(raw_envelope, "document_key")
    ).otherwise(get_member(raw_envelope, "full_document"))
    numbers = [
        F.struct(
            parts["fields"][name].alias("value"),
            string_value(get_member(document, name)).alias("literal"),
        )
        for name in _NUMERIC_FIELDS
    ]

    def coerce_to_integer(number: Column) -> Column:
        is_numeric = (json_type(number["value"]) == "number") | number["literal"].rlike(
            _INTEGER_PATTERN
        )
        return F.coalesce(
            F.when(is_numeric, parse_exact_long(number["literal"])).cast("variant"),
            number["value"],
        )

    return let(
        F.transform(F.array(*numbers), coerce_to_integer),
        lambda values: parts.withField("fields.level", values[0]).withField(
            "fields.score", values[1]
        ),
    )


def cluster_by_cause(messages: DataFrame) -> DataFrame:
    """Cluster dead letters whose payloads are malformed in the same way.

    Payloads are compared by error signature rather than raw text, which is nearly identical across
    messages. Plain-text payloads are grouped by template, with the variable words masked.

    Returns one row per reason and `cause`, with its message count, time range and earliest message.
    `shapes` is the number of distinct payloads after masking their values.
    """
    text = payload()
    cause = let(
        parse_message(text),
        lambda parts: F.when(
            parts["envelope"].isNull(), _describe_syntax_error(text)
        ).otherwise(_describe_field_errors(parts)),
    )
    diagnosed = (
        dead_letters(messages)
        .distinct()
        .withColumns({"cause": cause, "shape": F.xxhash64(_mask_values(text))})
    )
    shapes = diagnosed.groupBy("shape", "reason", "cause").agg(
        F.count("*").alias("messages"),
        F.min(F.struct("published_at", *MESSAGE_POSITION, "msg_value")).alias(
            "example"
        ),
        F.max("published_at").alias("last_seen"),
    )
    return (
        _with_rare_words_masked(materialize(shapes, "dead-letter-shapes"))
        .groupBy("reason", "cause")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("shapes"),
            F.min("example").alias("example"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            F.substring(F.sha2(F.concat_ws("\n", "reason", "cause"), 256), 1, 16).alias(
                "cluster_id"
            ),
            "reason",
            "cause",
            "messages",
            "shapes",
            F.col("example.published_at").alias("first_seen"),
            "last_seen",
            F.col("example.partition_id").alias("example_partition_id"),
            F.col("example.msg_offset").alias("example_offset"),
            F.make_valid_utf8(F.col("example.msg_value").cast("string")).alias(
                "example_payload"
            ),
        )
    )


def _with_rare_words_masked(shapes: DataFrame) -> DataFrame:
    """Reduce each plain-text `cause` to a template, so texts that differ only in a few variable words match.

    A word's document frequency is the number of shapes containing it. The 75th percentile of these frequencies
    within a text estimates how common its template is. Rarer words whose frequency is at most the square root
    of that estimate are masked as variables. This avoids pairwise comparison of texts.
    """
    text = F.substring("cause", len(_PLAIN_TEXT_PREFIX) + 1, F.length("cause"))
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}_]+|[^\p{L}\p{M}_]+"), 0)
    plain_text_shapes = shapes.filter(F.col("cause").startswith(_PLAIN_TEXT_PREFIX))
    token_rows = plain_text_shapes.select(
        "shape", F.posexplode(tokens).alias("place", "piece")
    )
    frequencies = (
        token_rows.filter(F.col("piece").rlike(r"\p{L}"))
        .groupBy("piece")
        .agg(F.count_distinct("shape").alias("seen"))
    )
    tokens_by_shape = (
        lookup_join(token_rows, frequencies, "piece")
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "piece", "seen"))).alias(
                "pieces"
            ),
            F.percentile_approx("seen", 0.75).alias("common"),
        )
    )

    def mask_if_rare(token: Column) -> Column:
        return F.when(
            (token.seen < F.col("common")) & (token.seen <= F.sqrt("common")), "#"
        ).otherwise(token.piece)

    template = F.regexp_replace(
        F.array_join(F.transform("pieces", mask_if_rare), ""),
        r"#(?:[^\p{L}#]*+#)++",
        "#",
    )
    templates = tokens_by_shape.select(
        "shape", F.concat(F.lit(_PLAIN_TEXT_PREFIX), template).alias("template")
    )
    cause = F.when(
        F.col("cause").startswith(_PLAIN_TEXT_PREFIX), F.col("template")
    ).otherwise(F.col("cause"))
    return shapes.join(templates, "shape", "left").withColumn("cause", cause)


def _mask_values(text: Column) -> Column:
    """Blank out JSON string values and replace every word containing a digit with '#'."""
    redacted = F.regexp_replace(
        F.make_valid_utf8(text), r'(:\s*")(?:[^"\\]++|\\.)*+', "$1"
    )
    return F.regexp_replace(redacted, r"\b[A-Za-z_]*+\d\w*+", "#")


def _describe_syntax_error(text: Column) -> Column:
    """Describe why a payload does not parse as a single JSON object."""
    first_value = F.try_parse_json(text)
    without_strings = F.regexp_replace(text, r'"(?:[^"\\]++|\\.?)*+(?:"|\z)', "")
    has_unclosed_brace = F.regexp_count(without_strings, F.lit(r"\{")) > F.regexp_count(
        without_strings, F.lit(r"\}")
    )
    return (
        F.when(text.isNull(), "no payload")
        .when(~F.is_valid_utf8(text), "payload is not UTF-8")
        .when(text.rlike(r"^\s*\z"), "payload is empty")
        .when(
            json_type(first_value) != "object",
            F.concat(F.lit("payload is a JSON "), json_type(first_value)),
        )
        .when(
            first_value.isNotNull() & without_strings.rlike(r"\}\s*\{"),
            "several envelopes in one payload",
        )
        .when(first_value.isNotNull(), "text after the envelope")
        .when(
            ~starts_with_brace(text),
            F.concat(F.lit(_PLAIN_TEXT_PREFIX), _mask_values(text)),
        )
        .when(F.json_object_keys(text).isNotNull(), "repeated key")
        .when(has_unclosed_brace, "payload is cut off")
        .otherwise("broken JSON syntax")
    )


def _describe_field_errors(parts: Column) -> Column:
    """Describe the field-level validation errors behind a parsed envelope's rejection `reason`."""
    envelope = parts["envelope"]
    cluster_time = parts["clock"]
    fields = parts["fields"]
    required_str = ("a JSON string", "a quoted number")
    optional_str = (*required_str, "empty", "absent")
    optional_int = ("an integer", "absent")
    optional_obj = ("a JSON object", "absent")
    expectations = (
        ("bad_envelope", "id", envelope["id"], optional_str),
        ("bad_envelope", "operation_type", envelope["operation_type"], optional_str),
        ("bad_envelope", "cluster_time", envelope["cluster_time"], optional_obj),
        ("bad_envelope", "cluster_time.T", cluster_time["T"], optional_int),
        ("bad_envelope", "cluster_time.I", cluster_time["I"], optional_int),
        ("missing_event_id", "id", envelope["id"], required_str),
        (
            "missing_operation",
            "operation_type",
            envelope["operation_type"],
            required_str,
        ),
        ("bad_document", "document", parts["document"], optional_obj),
        ("bad_document", "_id", fields["_id"], optional_str),
        ("bad_document", "username", fields["username"], optional_str),
        ("bad_document", "level", fields["level"], optional_int),
        ("bad_document", "score", fields["score"], optional_int),
    )
    field_checks = [
        F.when(
            F.col("reason") == reason,
            F.struct(
                F.lit(name).alias("name"),
                value.alias("value"),
                F.lit(list(allowed_types)).alias("kinds"),
            ),
        )
        for reason, name, value, allowed_types in expectations
    ]

    def describe_error(check: Column) -> Column:
        actual_type = _describe_value(check["value"])
        return F.when(
            ~F.array_contains(check["kinds"], actual_type),
            F.concat(check["name"], F.lit(" is "), actual_type),
        )

    out_of_range_field = F.when(
        F.col("reason") == "bad_envelope", "cluster_time"
    ).otherwise("level")
    errors = F.array_join(F.transform(F.array(*field_checks), describe_error), "; ")
    return F.when(errors != "", errors).otherwise(
        F.concat(out_of_range_field, F.lit(" is out of range"))
    )


def _describe_value(value: Column) -> Column:
    text = string_value(value)
    return (
        F.when(is_absent(value), "absent")
        .when(text == "", "empty")
        .when(text.rlike(_INTEGER_PATTERN), "a quoted number")
        .when(F.schema_of_variant(value) == "BIGINT", "an integer")
        .when(json_type(value) == "number", "a decimal or oversized number")
        .otherwise(F.concat(F.lit("a JSON "), json_type(value)))
    )
