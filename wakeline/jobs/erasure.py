"""Erase deleted players' data from the record log and the topic."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.operations import is_delete
from wakeline.operators import merge
from wakeline.operators.messages import VALID, get_valid_records, validate
from wakeline.plans.evaluation import frees_scratch, materialize
from wakeline.plans.grouping import aggregate_by_text, build_bitmaps, bitmap_cardinality
from wakeline.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from wakeline.sinks.versioned import store, write_tables

_COUNT_COLUMNS = (
    "records_removed",
    "messages_removed",
    "rejects_removed",
    "deletes_kept",
)

# This encoding maps every byte to a character, so any payload can be split as text.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


@frees_scratch
def erase_deleted(
    records: DataFrame, messages: DataFrame, players: DataFrame, output_dir: str
) -> DataFrame:
    """Write `records` and `topic` without the data of players that end up deleted after applying both.

    Delete events are retained. Invalid messages are removed if they contain a deleted player's id in quotes.
    Writes and returns a `report` of ids and counts only. Each table is replaced atomically, so reruns are safe.
    """
    is_valid = F.col("route") == VALID
    ids = F.when(is_valid, F.array("id")).otherwise(
        _extract_quoted_strings(F.col("msg_value"))
    )
    id_references = validate(messages).select(
        *MESSAGE_ORDER, "cdc_operation", "route", F.explode(ids).alias("id")
    )
    id_references = materialize(id_references, "mentions")
    deleted_ids = materialize(
        _find_deleted_ids(records, id_references.filter(is_valid), players),
        "deleted-ids",
    )

    messages_to_erase = id_references.filter(~(is_valid & is_delete())).join(
        deleted_ids, "id", "left_semi"
    )
    erasure_join_args = (
        deleted_ids.withColumnRenamed("id", "erased_id"),
        (F.col("id") == F.col("erased_id")) & ~is_delete(),
    )
    tables = write_tables(
        output_dir,
        records=records.join(*erasure_join_args, "left_anti"),
        topic=messages.join(
            messages_to_erase, list(MESSAGE_POSITION), "left_anti"
        ).select(*messages.columns),
    )

    def tag_with_metric(
        df: DataFrame, metric: str, *position: str | Column
    ) -> DataFrame:
        return df.select("id", F.lit(metric), *position).toDF(
            "id", "count", "log", "number"
        )

    record_position = F.lit(None), "delivery_id"
    metric_inputs = (
        tag_with_metric(
            records.join(*erasure_join_args, "left_semi"),
            "records_removed",
            *record_position,
        ),
        tag_with_metric(
            messages_to_erase.filter(is_valid), "messages_removed", *MESSAGE_POSITION
        ),
        tag_with_metric(
            messages_to_erase.filter(~is_valid), "rejects_removed", *MESSAGE_POSITION
        ),
        tag_with_metric(
            tables["records"].filter(is_delete()), "deletes_kept", *record_position
        ),
        tag_with_metric(
            get_valid_records(tables["topic"]).filter(is_delete()),
            "deletes_kept",
            *MESSAGE_POSITION,
        ),
    )
    counts = (
        build_bitmaps(
            reduce(DataFrame.union, metric_inputs), ["id", "count", "log"], "number"
        )
        .groupBy("id")
        .agg(
            *(
                bitmap_cardinality(F.col("count") == name).alias(name)
                for name in _COUNT_COLUMNS
            )
        )
    )
    return store(
        deleted_ids.join(counts, "id", "left").fillna(0), f"{output_dir}/report"
    )


def _find_deleted_ids(
    records: DataFrame, valid_messages: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the ids whose latest operation is a delete after applying `records` and then `valid_messages`."""
    log_operations = merge.upsert(players, records).select("id", "cdc_operation")
    topic_operations = aggregate_by_text(
        valid_messages,
        ["id"],
        F.max_by("cdc_operation", F.struct(*MESSAGE_ORDER)).alias("on_topic"),
    )
    return (
        log_operations.join(topic_operations, "id", "full")
        .filter("coalesce(on_topic, cdc_operation) = 'delete'")
        .select("id")
    )


def _extract_quoted_strings(payload: Column) -> Column:
    """Extract the distinct substrings between consecutive double quotes, preserving their exact bytes."""
    substrings = F.regexp_extract_all(
        F.decode(payload, _BYTE_PRESERVING_CHARSET), F.lit('"([^"]*+)(?=")')
    )
    return F.transform(
        F.array_distinct(substrings),
        lambda text: F.encode(text, _BYTE_PRESERVING_CHARSET).cast("string"),
    )
