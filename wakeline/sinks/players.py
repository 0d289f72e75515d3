"""File-backed sink for the players table."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import merge
from wakeline.schemas import MESSAGE_ORDER, PLAYERS, require_columns
from wakeline.sinks.folded import MergeOnReadTable
from wakeline.sources.tables import create_empty_df


class Target(Protocol):
    """A sink for player records, implemented by `PlayersTable` and `DatabaseTable`."""

    def create(self, players: DataFrame | None = None) -> None:
        """Create the table if it does not exist. An existing table is never reset."""

    def upsert(self, records: DataFrame, tag: str | None = None) -> None:
        """Upsert records idempotently."""

    def read(self) -> DataFrame:
        """Return one row per id with the eight target columns."""


class DuplicateKeyError(ValueError):
    """Raised when a table keyed by id contains duplicate ids."""


class Snapshot(NamedTuple):
    """Point-in-time player states and the parts they were read from."""

    states: DataFrame
    parts: list[str]

    @property
    def rows(self) -> DataFrame:
        return merge.states_to_player_rows(self.states)


def require_unique_ids(players: DataFrame) -> None:
    duplicate = players.groupBy("id").count().filter("count > 1").orderBy("id").first()
    if duplicate:
        raise DuplicateKeyError(
            f"id {duplicate['id']!r} occurs {duplicate['count']} times"
        )


class PlayersTable(MergeOnReadTable):
    """A target that keeps the latest record per id according to `order`, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = MESSAGE_ORDER,
        **options,
    ):
        super().__init__(spark, path, **options)
        self.order = order

    def _fold(self, rows: DataFrame) -> DataFrame:
        return merge.combine_states(rows)

    def create(self, players: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeded with `players`, whose ids must be unique."""
        if self.exists():
            return
        if players is None:
            players = create_empty_df(self.table.spark, PLAYERS)
        require_columns(players, PLAYERS, "starting rows")
        self.table.replace(
            merge.target_to_states(players, self.order), check=require_unique_ids
        )

    def upsert(self, records: DataFrame, tag: str | None = None) -> None:
        """Upsert `records` atomically and idempotently."""
        require_columns(records, PLAYERS, "records")
        self.add(merge.reduce_records(records, self.order), tag)

    def states(self, parts: list[str] | None = None) -> DataFrame:
        """Return one state per id. Each part is already merged, so reading a compacted table needs no shuffle."""
        parts = self.table.parts if parts is None else parts
        stored_states = self.table.read(parts)
        return self._fold(stored_states) if len(parts) > 1 else stored_states

    def read(self) -> DataFrame:
        return self.snapshot().rows

    def snapshot(self) -> Snapshot:
        parts = self.table.parts
        return Snapshot(self.states(parts), parts)

    def rewrite(self, snapshot: Snapshot, states: DataFrame) -> None:
        """Atomically replace `snapshot` with `states`, failing on duplicate ids.

        Positions are preserved, so a redelivered record still cannot overwrite a newer one.
        """
        require_columns(merge.states_to_player_rows(states), PLAYERS, "rewritten rows")
        aligned_states = merge.in_order(
            states, snapshot.states.select("latest.position.*").columns
        )
        self.table.replace(
            aligned_states.select(*snapshot.states.columns),
            parts=snapshot.parts,
            check=require_unique_ids,
        )
