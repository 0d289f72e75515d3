"""Audit capture guarantees: retries follow the policy, checkpoints follow publishing, and no events are lost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.envelopes import to_envelopes, to_messages
from wakeline.operators.messages import DEAD, validate, with_route
from wakeline.operators.positions import Position
from wakeline.plans.evaluation import materialize
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.joins import lookup_join
from wakeline.retry import RetryPolicy
from wakeline.schemas import MESSAGE_POSITION, SOURCE_ORDER

# Columns that must match between a change event and its message, starting with the source position.
_COMPARED_COLUMNS = (
    *SOURCE_ORDER,
    "cdc_operation",
    "id",
    "username",
    "level",
    "score",
    "created_at",
    "updated_at",
)


def find_retried_calls(
    attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return calls that failed at least once, with the outcome and the count of waits below the `policy` backoff."""
    failed_call_ids = (
        attempts.filter("error_code IS NOT NULL OR attempt_no > 1")
        .select("call_id")
        .distinct()
    )
    rows = lookup_join(attempts, failed_call_ids, "call_id", "left_semi")
    # After deduplication each call has only a few attempts, so a regular window is sufficient.
    prev_attempt = F.lag(F.struct("attempt_no", "attempted_at")).over(
        Window.partitionBy("call_id").orderBy("attempt_no")
    )

    prev_attempt_no = F.col("before.attempt_no").cast("bigint")
    backoff = policy.first_wait_seconds * F.pow(
        F.lit(policy.growth), prev_attempt_no - 1
    )
    required_wait_us = (
        F.least(backoff, F.lit(policy.longest_wait_seconds)) * clock.MICROS_PER_SECOND
    )
    actual_wait_us = clock.micros_between(
        F.col("before.attempted_at"), F.col("attempted_at")
    )
    is_early_retry = (F.col("attempt_no") == prev_attempt_no + 1) & (
        actual_wait_us < required_wait_us
    )

    last_attempt = F.max(F.struct("attempt_no", "call_type", "event_id", "error_code"))
    outcome = (
        F.when(last_attempt["error_code"].isNull(), "recovered")
        .when(last_attempt["attempt_no"] >= policy.attempts, "exhausted")
        .otherwise("stopped")
    )
    return (
        rows.distinct()
        .withColumn("before", prev_attempt)
        .groupBy("call_id")
        .agg(
            last_attempt["call_type"].alias("call_type"),
            last_attempt["event_id"].alias("event_id"),
            F.count("*").alias("attempts"),
            outcome.alias("outcome"),
            last_attempt["error_code"].alias("last_error"),
            clock.micros_between(F.min("attempted_at"), F.max("attempted_at")).alias(
                "elapsed_us"
            ),
            F.count_if(is_early_retry).alias("short_waits"),
        )
    )


def find_unsafe_checkpoints(attempts: DataFrame) -> DataFrame:
    """Return events checkpointed before or without being published, or published but never checkpointed."""

    def first_success_at(call_type: str) -> Column:
        return F.min(F.when(F.col("call_type") == call_type, F.col("attempted_at")))

    finding = (
        F.when(F.col("published_at").isNull(), "saved_unpublished")
        .when(F.col("saved_at").isNull(), "published_unsaved")
        .when(F.col("saved_at") < F.col("published_at"), "saved_early")
    )
    return (
        attempts.filter("error_code IS NULL AND call_type IN ('publish', 'save_token')")
        .groupBy("event_id")
        .agg(
            first_success_at("publish").alias("published_at"),
            first_success_at("save_token").alias("saved_at"),
        )
        .select("event_id", finding.alias("finding"), "published_at", "saved_at")
        .filter("finding IS NOT NULL")
    )


def find_misdelivered_events(
    changes: DataFrame, messages: DataFrame, checkpoint: Position | None
) -> DataFrame:
    """Return events up to `checkpoint` whose messages on the topic are missing, all unusable, or duplicated."""
    is_checkpointed = ~checkpoint.precedes_row() if checkpoint else F.lit(False)
    events = to_envelopes(changes).filter(F.col("decodable") & is_checkpointed)
    message_counts = (
        with_route(messages.filter("msg_key IS NOT NULL"))
        .select(
            *MESSAGE_POSITION, "msg_key", (F.col("route") != DEAD).alias("is_usable")
        )
        .distinct()
        .groupBy(F.col("msg_key").cast("string").alias("event_id"))
        .agg(F.count("*").alias("copies"), F.count_if("is_usable").alias("usable"))
    )
    finding = (
        F.when(F.col("copies") == 0, "lost")
        .when(F.col("usable") == 0, "unusable")
        .otherwise("repeated")
    )
    return (
        events.join(message_counts, "event_id", "left")
        .fillna({"copies": 0, "usable": 0})
        .filter("usable != 1")
        .select(
            "raw_id",
            "event_id",
            "operation_type",
            "copies",
            "usable",
            finding.alias("finding"),
        )
    )


def build_messages_to_republish(
    changes: DataFrame, messages: DataFrame, checkpoint: Position | None
) -> DataFrame:
    """Build a message for each event up to `checkpoint` with no usable envelope on the topic, under any key.

    If the apply stage would also reject the new message, `reason` explains why.
    """
    is_checkpointed = ~checkpoint.precedes_row() if checkpoint else F.lit(False)
    events = to_envelopes(changes).filter(F.col("decodable") & is_checkpointed)
    published_ids = (
        validate(messages).filter(F.col("route") != DEAD).select("event_id").distinct()
    )
    missing_events = lookup_join(events, published_ids, "event_id", "left_anti")
    return with_route(to_messages(missing_events)).drop("route")


def find_altered_messages(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages whose record differs from that of their change event, with the `differing_columns`.

    The serialization round trip must be lossless. However, a republished event carries the document's state
    at republish time, which makes the target skip ahead. If only one side is a dead letter, they differ in `route`.

    Messages are matched to events by the event id in the envelope, falling back to the message key. When
    events share an id, the latest usable one is compared.
    """
    is_usable = F.col("route") != DEAD
    record = F.struct(
        *(F.when(is_usable, F.col(name)).alias(name) for name in _COMPARED_COLUMNS),
        "route"
    )
    key = F.col("msg_key").cast("string")
    captured = validate(
        to_messages(to_envelopes(changes).filter("decodable"))
    ).withColumn("key", key)
    expected_records = materialize(
        aggregate_by_text(captured, ["key"], F.max(record).alias("by_key")),
        "expected-records",
    )

    envelope_id = F.when(
        ~F.col("reason").eqNullSafe("bad_envelope"),
        F.nullif(F.col("event_id"), F.lit("")),
    )
    published = validate(messages).select(
        *MESSAGE_POSITION,
        record.alias("sent"),
        envelope_id.alias("id"),
        key.alias("key")
    )
    matched = lookup_join(
        lookup_join(published, expected_records.toDF("id", "by_id"), "id"),
        expected_records,
        "key",
    )
    actual = F.col("sent")
    expected = F.coalesce("by_id", "by_key")
    mismatches = (
        F.when(~actual[name].eqNullSafe(expected[name]), name)
        for name in (*_COMPARED_COLUMNS, "route")
    )
    diff_columns = F.when(
        F.lit(DEAD).isin(actual["route"], expected["route"]), "route"
    ).otherwise(F.concat_ws(",", *mismatches))
    event_id = F.when(F.col("by_id").isNotNull(), F.col("id")).otherwise(F.col("key"))
    return (
        matched.filter(actual != expected)
        .select(
            *MESSAGE_POSITION,
            event_id.alias("event_id"),
            diff_columns.alias("differing_columns")
        )
        .distinct()
    )
