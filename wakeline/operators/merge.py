"""Upserts implemented as an aggregation over per-player states.

A player's state is two structs that both begin with a `position` in some record order: `latest` holds
the last record's values, and `earliest` the first record's creation time. States combine with `max`
and `min`, which are associative, commutative and idempotent. Batches can therefore arrive out of order,
be replayed, and be merged incrementally, and each task reduces a hot key to one row before the shuffle.

An existing target row has a null position, which sorts first, so any record overwrites its values but
preserves its creation time. The upsert is thus a union and one aggregation, with no join.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions import clock
from wakeline.functions.operations import is_delete
from wakeline.plans.evaluation import materialize
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.joins import lookup_join
from wakeline.schemas import EVENT_ORDER, PLAYER_COLUMNS, STAGED_RECORDS, TOPIC_MESSAGES

# The columns that an upsert overwrites. The id and the creation time keep their original values.
OVERWRITTEN_COLUMNS = tuple(
    name for name in PLAYER_COLUMNS if name not in ("id", "created_at")
)

_ORDER_FIELDS = {field.name: field for field in (*STAGED_RECORDS, *TOPIC_MESSAGES)}


def _to_states(df: DataFrame, position: Column) -> DataFrame:
    return df.select(
        "id",
        F.struct(position.alias("position"), *OVERWRITTEN_COLUMNS).alias("latest"),
        F.struct(position.alias("position"), "created_at").alias("earliest"),
    )


def records_to_states(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert each record to a state, without aggregating."""
    return _to_states(records, F.struct(*order))


def target_to_states(players: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert each target row to a state that sorts before every record."""
    return _to_states(
        players, F.lit(None).cast(StructType([_ORDER_FIELDS[name] for name in order]))
    )


def union_states(
    players: DataFrame, records: DataFrame, order: Sequence[str]
) -> DataFrame:
    return target_to_states(players, order).unionByName(
        records_to_states(records, order)
    )


def combine_states(states: DataFrame, *also: Column) -> DataFrame:
    """Aggregate to one state per id, including any extra aggregates in `also`."""
    aggregates = F.max("latest").alias("latest"), F.min("earliest").alias("earliest")
    return aggregate_by_text(states, ["id"], *aggregates, *also)


def reduce_records(records: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    return combine_states(records_to_states(records, order))


def states_to_player_rows(states: DataFrame, *also: Column | str) -> DataFrame:
    """Project combined states onto the target's eight columns, plus any extra columns in `also`."""
    source_columns = {"id": "id", "created_at": "earliest.created_at"}
    return states.select(
        *(source_columns.get(name, f"latest.{name}") for name in PLAYER_COLUMNS), *also
    )


def upsert(
    players: DataFrame, records: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Upsert `records` into the target: last write wins, creation time is preserved, deletes leave tombstones."""
    return states_to_player_rows(combine_states(union_states(players, records, order)))


def in_order(states: DataFrame, order: Sequence[str]) -> DataFrame:
    """Align the position structs with the fields in `order`, filling missing fields with null."""
    existing_fields = states.select("latest.position.*").columns

    def align_position(state_struct: Column) -> Column:
        position = state_struct["position"]
        fields = {
            name: position[name] if name in existing_fields else F.lit(None)
            for name in order
        }
        typed_fields = (
            value.cast(_ORDER_FIELDS[name].dataType).alias(name)
            for name, value in fields.items()
        )
        return state_struct.withField(
            "position", F.when(position.isNotNull(), F.struct(*typed_fields))
        )

    return states.withColumns(
        {name: align_position(F.col(name)) for name in ("latest", "earliest")}
    )


def build_merge_states(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Union the `stored` states, flagged `is_stored`, with one unaggregated state per record, using event order.

    Fields found only in the stored positions are appended last, so the result can be stored again.
    """
    order = list(
        dict.fromkeys((*EVENT_ORDER, *stored.select("latest.position.*").columns))
    )
    incoming = records_to_states(
        records, [name for name in order if name in records.columns]
    )
    aligned = (
        in_order(df, order).withColumn("is_stored", F.lit(df is stored))
        for df in (stored, incoming)
    )
    return DataFrame.unionByName(*aligned)


def combine_unless_stale(states: DataFrame) -> DataFrame:
    """Combine the output of `build_merge_states`, keeping a stored row if it is newer than the player's last record.

    `action` reports the outcome: inserted, updated, stale or untouched.
    """
    stored = F.max(F.when(F.col("is_stored"), F.col("latest"))).alias("stored")
    incoming = F.max(F.when(~F.col("is_stored"), F.col("latest"))).alias("incoming")
    is_stale = F.expr(
        "stored.cdc_timestamp > incoming.cdc_timestamp OR stored.position > incoming.position"
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("incoming").isNull(), "untouched")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    resolved_latest = F.when(is_stale, F.col("stored")).otherwise(F.col("latest"))
    combined = combine_states(states, stored, incoming)
    return combined.select(
        "id", resolved_latest.alias("latest"), "earliest", action.alias("action")
    )


def combine_with_hard_deletes(states: DataFrame) -> DataFrame:
    """Combine states without tombstones. A delete discards history, so a recreated player gets a new creation time.

    The standard aggregation resolves everything except the creation time of recreated players. That is computed
    with a shuffle hash join against those players, which avoids a sort-merge join sorting all records by id.
    """
    position = F.struct("latest.position")
    delete_position = F.col("erased_up_to")
    last_delete = F.max(F.when(is_delete("latest.cdc_operation"), position)).alias(
        "erased_up_to"
    )
    combined = materialize(combine_states(states, last_delete), "folded-players")
    recreated = combined.filter(position > delete_position)
    creation_times = states.select("id", "earliest", position.alias("place"))
    joined = lookup_join(
        creation_times,
        recreated.select("id", delete_position).hint("shuffle_hash"),
        "id",
        "inner",
    )
    after_delete = joined.filter(F.col("place") > delete_position).select(
        "id", "earliest"
    )
    reset_states = combine_states(
        recreated.select("id", "latest").unionByName(
            after_delete, allowMissingColumns=True
        )
    )
    return (
        combined.filter(delete_position.isNull())
        .drop("erased_up_to")
        .unionByName(reset_states)
    )


def overwrite_values(states: DataFrame, players: DataFrame) -> DataFrame:
    """Overwrite the values in combined `states` with the rows of `players` by id, preserving positions."""
    replacement = F.col("given")

    def overwrite_struct(struct_name: str, field_names: Sequence[str]) -> Column:
        values = F.struct(
            F.col(f"{struct_name}.position"),
            *(replacement[name].alias(name) for name in field_names),
        )
        return (
            F.when(replacement.isNull(), F.col(struct_name))
            .otherwise(values)
            .alias(struct_name)
        )

    joined = states.join(
        players.select("id", F.struct(*PLAYER_COLUMNS).alias("given")), "id", "full"
    )
    return joined.select(
        "id",
        overwrite_struct("latest", OVERWRITTEN_COLUMNS),
        overwrite_struct("earliest", ["created_at"]),
    )


def build_snapshots_as_of(
    players: DataFrame, records: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Build the expected target snapshot just before each cutoff, in a single pass over the records."""

    def build_snapshot(cutoff: datetime) -> Column:
        as_of = clock.literal(cutoff)
        is_included = F.col("latest.position").isNull() | (
            F.col("latest.cdc_timestamp") < as_of
        )
        return F.struct(
            as_of.alias("as_of"),
            F.max(F.when(is_included, F.col("latest"))).alias("latest"),
        )

    snapshots = F.array(*map(build_snapshot, cutoffs)).alias("snapshots")
    states = (
        combine_states(union_states(players, records, EVENT_ORDER), snapshots)
        .select("id", "earliest", F.inline("snapshots"))
        .filter("latest IS NOT NULL")
    )
    return states_to_player_rows(states, "as_of").select("as_of", *PLAYER_COLUMNS)


def combine_with_last_username(states: DataFrame) -> DataFrame:
    """Combine the output of `build_merge_states` and add `last_username`, the last known username for tombstones."""
    has_username = (F.col("latest.username") != "") & (
        F.col("is_stored") | ~is_delete("latest.cdc_operation")
    )
    latest_with_username = F.max(
        F.when(has_username, F.struct("latest.position", "latest.username"))
    )
    return combine_states(
        states, latest_with_username["username"].alias("last_username")
    )
