"""Relational database sink for the players table, with transactional writes from the executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, TimestampNTZType

from wakeline.functions import clock
from wakeline.functions.sort_keys import sort_key
from wakeline.operators import merge
from wakeline.operators.batching import BATCH_SIZE
from wakeline.operators.logs import BULK_THRESHOLD
from wakeline.operators.routing import WORKER_COUNT
from wakeline.schemas import ARRIVAL_ORDER, PLAYER_COLUMNS, PLAYERS, require_columns
from wakeline.settings import SettingsError

# Each row also stores the sort keys of its first and last records. Both are null for rows from the initial load.
_POSITION_COLUMNS = ("first_position", "last_position")
_WRITTEN_COLUMNS = (*PLAYER_COLUMNS, *_POSITION_COLUMNS)
_COLUMN_LIST = ", ".join(_WRITTEN_COLUMNS)
_STAGING_TABLE = "wakeline_incoming"


class DatabaseWriteError(RuntimeError):
    """Raised when a database connection or transaction fails during a write."""


class Dialect:
    """SQL dialect for SQLite and other databases that support `ON CONFLICT` and `?` placeholders."""

    placeholder = "?"
    types = {
        "string": "TEXT",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "timestamp_ntz": "TEXT",
        "binary": "BLOB",
    }
    stores_nul = True

    def column_definitions(self) -> str:
        spark_types = {field.name: field.dataType.simpleString() for field in PLAYERS}
        return ", ".join(
            f"{name} {self.types[spark_types.get(name, 'binary')]}"
            for name in _WRITTEN_COLUMNS
        )

    def insert(self, table: str) -> str:
        placeholders = ", ".join([self.placeholder] * len(_WRITTEN_COLUMNS))
        return f"INSERT INTO {table} ({_COLUMN_LIST}) VALUES ({placeholders})"

    def bulk_load(self, cursor: Any, table: str, rows: list[tuple]) -> None:
        cursor.executemany(self.insert(table), rows)

    def decode(self, data_type: DataType, values: Sequence) -> list:
        """Convert fetched values for Spark. Timestamps are text or timezone-aware, depending on the database."""
        if data_type != TimestampNTZType():
            return list(values)
        return [
            value and clock.to_naive_utc(datetime.fromisoformat(str(value)))
            for value in values
        ]


class PostgresDialect(Dialect):
    """SQL dialect for PostgreSQL, using psycopg 3."""

    placeholder = "%s"
    types = {
        **Dialect.types,
        "timestamp_ntz": "TIMESTAMP WITH TIME ZONE",
        "binary": "BYTEA",
    }
    stores_nul = False

    def bulk_load(self, cursor: Any, table: str, rows: list[tuple]) -> None:
        with cursor.copy(f"COPY {table} ({_COLUMN_LIST}) FROM STDIN") as copy:
            for row in rows:
                copy.write_row(row)


def connect_to_postgres(uri: str) -> Any:
    """Open a PostgreSQL connection. psycopg is an optional dependency, needed only here."""
    try:
        import psycopg
    except ImportError as error:
        raise SettingsError(
            "writing to PostgreSQL needs psycopg 3 on every Spark node"
        ) from error
    return psycopg.connect(uri)


@dataclass(frozen=True)
class DatabaseTable:
    """A table with primary key `id`. `connect` opens a DB-API connection and must work on every executor.

    Records are reduced to one row per id before writing, which avoids duplicate-key errors and row lock
    contention between connections. The latest record by `order` is kept, regardless of which call writes it.
    `guarded` also prevents overwriting initial rows whose source timestamp is newer than the incoming record's.

    If the database rejects NUL in text, it is replaced with U+FFFD. This could cause id collisions, so rows with
    NUL in the id are written to `<name>_quarantine` with the id hex-encoded. Retries are left to the calling job.
    """

    connect: Callable[[], Any]
    dialect: Dialect = PostgresDialect()
    name: str = "players"
    order: Sequence[str] = ARRIVAL_ORDER
    guarded: bool = False
    connections: int = WORKER_COUNT
    batch_size: int = BATCH_SIZE

    @property
    def _table(self) -> str:
        return _quote_table_name(self.name)

    @property
    def _quarantine(self) -> str:
        return _quote_table_name(f"{self.name}_quarantine")

    def create(self, players: DataFrame | None = None) -> None:
        """Create the table and its position columns if missing, then insert any `players` not already present."""
        columns = self.dialect.column_definitions()
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            for table in (
                [self._table]
                if self.dialect.stores_nul
                else [self._table, self._quarantine]
            ):
                cursor.execute(
                    f"CREATE TABLE IF NOT EXISTS {table} ({columns}, PRIMARY KEY (id))"
                )
            cursor.execute(f"SELECT * FROM {self._table} WHERE false")
            for name in sorted(
                set(_POSITION_COLUMNS) - {column[0] for column in cursor.description}
            ):
                cursor.execute(
                    f"ALTER TABLE {self._table} ADD COLUMN {name} {self.dialect.types['binary']}"
                )
            connection.commit()
        if players is not None:
            require_columns(players, PLAYERS, "starting rows")
            null_positions = dict.fromkeys(
                _POSITION_COLUMNS, F.lit(None).cast("binary")
            )
            self._write(players.withColumns(null_positions), lambda table: "NOTHING")

    def upsert(self, records: DataFrame, tag: str | None = None) -> None:
        """Upsert `records`. The write is idempotent, so replays do not need a `tag`."""
        require_columns(records, PLAYERS, "records")
        keyed_df = records.withColumn(
            "key", sort_key(records, self.order).cast("binary")
        )
        boundary_keys = F.col("earliest.position.key"), F.col("latest.position.key")
        positions = (
            key.alias(name) for key, name in zip(boundary_keys, _POSITION_COLUMNS)
        )
        self._write(
            merge.states_to_player_rows(
                merge.reduce_records(keyed_df, ["key"]), *positions
            ),
            self._update,
        )

    def _update(self, table: str) -> str:
        is_later = f"({table}.last_position > excluded.last_position) IS NOT TRUE"
        if self.guarded:
            is_later += (
                f" AND ({table}.cdc_timestamp > excluded.cdc_timestamp) IS NOT TRUE"
            )
        conditions = dict.fromkeys(
            (*merge.OVERWRITTEN_COLUMNS, "last_position"), is_later
        )
        conditions |= dict.fromkeys(
            ("created_at", "first_position"),
            f"excluded.first_position < {table}.first_position",
        )
        clauses = (
            f"{col} = CASE WHEN {conditions[col]} THEN excluded.{col} ELSE {table}.{col} END"
            for col in conditions
        )
        return "UPDATE SET " + ", ".join(clauses)

    def read(self) -> DataFrame:
        """Read the table on the executors, using keyset pagination within primary key ranges."""
        buckets_sql = f"SELECT id, ntile({self.connections}) OVER (ORDER BY id) AS share FROM {self._table}"
        with closing(self.connect()) as connection:
            key_ranges = _fetch_all(
                connection,
                f"SELECT min(id), max(id) FROM ({buckets_sql}) shares GROUP BY share",
            )

        def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for range_index in batch["id"].to_pylist():
                    yield from self._pages(*key_ranges[range_index])

        tasks = SparkSession.active().range(
            len(key_ranges), numPartitions=self.connections
        )
        return tasks.mapInArrow(fetch_ranges, PLAYERS)

    def _pages(self, first_id: str, last_id: str) -> Iterator[pa.RecordBatch]:
        placeholder = self.dialect.placeholder
        comparison = ">="
        with closing(self.connect()) as connection:
            while rows := _fetch_all(
                connection,
                f"SELECT {', '.join(PLAYER_COLUMNS)} FROM {self._table} "
                f"WHERE id {comparison} {placeholder} AND id <= {placeholder} ORDER BY id LIMIT {self.batch_size}",
                first_id,
                last_id,
            ):
                columns = [
                    self.dialect.decode(field.dataType, values)
                    for field, values in zip(PLAYERS, zip(*rows))
                ]
                yield pa.record_batch(columns, to_arrow_schema(PLAYERS))
                first_id, comparison = rows[-1][0], ">"

    def _write(self, players: DataFrame, on_conflict: Callable[[str], str]) -> None:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield write errors instead of raising, so Spark task retries do not multiply job-level retries."""
            try:
                self._send_all(batches, on_conflict)
            except Exception as error:
                yield pa.record_batch({"failure": [f"{type(error).__name__}: {error}"]})

        failures = (
            self._storable(players)
            .repartition(self.connections)
            .mapInArrow(write_partition, "failure string")
        )
        if failure_rows := failures.collect():
            raise DatabaseWriteError(failure_rows[0].failure)

    def _storable(self, players: DataFrame) -> DataFrame:
        """Encode rows for the database and add a `quarantined` flag."""
        df = players.select(*_WRITTEN_COLUMNS, F.lit(False).alias("quarantined"))
        encoded = {
            name: clock.format_rfc3339(df[name])
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        if not self.dialect.stores_nul:
            nul = F.lit("\0")
            replacement = F.lit("\N{REPLACEMENT CHARACTER}")
            encoded |= {
                name: F.replace(name, nul, replacement)
                for name, dtype in df.dtypes
                if dtype == "string"
            }
            encoded["quarantined"] = F.contains("id", nul)
            encoded["id"] = F.when(encoded["quarantined"], F.hex("id")).otherwise(
                df["id"]
            )
        return df.withColumns(encoded)

    def _send_all(
        self, batches: Iterator[pa.RecordBatch], on_conflict: Callable[[str], str]
    ) -> None:
        """Write up to `batch_size` rows per transaction. Closing the connection rolls back a failed transaction."""
        size = self.batch_size
        chunks = (
            batch.slice(start, size)
            for batch in batches
            for start in range(0, len(batch), size)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        with closing(self.connect()) as connection:
            for chunk in chain([first_chunk], chunks):
                is_quarantined = chunk["quarantined"]
                for table, mask in (
                    (self._table, pc.invert(is_quarantined)),
                    (self._quarantine, is_quarantined),
                ):
                    if rows := list(
                        zip(
                            *chunk.select(_WRITTEN_COLUMNS)
                            .filter(mask)
                            .to_pydict()
                            .values()
                        )
                    ):
                        self._send(
                            connection.cursor(),
                            table,
                            rows,
                            f"ON CONFLICT (id) DO {on_conflict(table)}",
                        )
                connection.commit()

    def _send(
        self, cursor: Any, table: str, rows: list[tuple], on_conflict: str
    ) -> None:
        """Insert small batches directly. For large ones, bulk-load a staging table and merge it, which is faster."""
        if len(rows) < BULK_THRESHOLD:
            cursor.executemany(f"{self.dialect.insert(table)} {on_conflict}", rows)
            return
        columns = self.dialect.column_definitions()
        cursor.execute(
            f"CREATE TEMPORARY TABLE IF NOT EXISTS {_STAGING_TABLE} ({columns})"
        )
        self.dialect.bulk_load(cursor, _STAGING_TABLE, rows)
        staging_sql = f"SELECT {_COLUMN_LIST} FROM {_STAGING_TABLE} WHERE true"
        cursor.execute(
            f"INSERT INTO {table} ({_COLUMN_LIST}) {staging_sql} {on_conflict}"
        )
        cursor.execute(f"DELETE FROM {_STAGING_TABLE}")


def _quote_table_name(table: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in table.split("."))


def _fetch_all(connection: Any, sql: str, *parameters: Any) -> list[tuple]:
    cursor = connection.cursor()
    cursor.execute(sql, parameters)
    return cursor.fetchall()
