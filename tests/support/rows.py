"""Synthetic row factories with sensible defaults, and helpers to load the rows into Spark."""

import json
import time
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.schemas import TABLES

EPOCH = datetime(1970, 1, 1)

# Start of a one-hour daylight saving time gap in the test session's time zone.
START = datetime(2025, 3, 9, 2)
START_SECONDS = int((START - EPOCH).total_seconds())


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def player(player_id: str, **changed) -> dict:
    row = dict(
        id=player_id,
        username="stored",
        level=1,
        score=10,
        created_at=at(-100),
        updated_at=at(-50),
    )
    return {**row, "cdc_operation": "insert", "cdc_timestamp": at(-50), **changed}


def record(number: int, player_id: str = "p", **changed) -> dict:
    """Build a staged record whose delivery ID, event ID and message offset derive from `number`."""
    return {
        **dict(
            delivery_id=number,
            id=player_id,
            username=f"name{number}",
            level=1,
            score=number,
        ),
        **dict(
            created_at=at(number),
            updated_at=at(number),
            cdc_operation="update",
            cdc_timestamp=at(number),
        ),
        **dict(ordinal=1, event_id=f"e{number:04d}", partition_id=0, msg_offset=number),
        **dict(received_at=at(number + 1), worker_id=0, batch_id=number),
        **changed,
    }


def make_document(player_id: str = "p", **changed) -> dict:
    timestamps = {
        "created_at": "2025-03-01T08:15:00Z",
        "updated_at": "2025-03-02T09:30:00.250Z",
    }
    return {
        "_id": player_id,
        "level": 5,
        "score": 50,
        "username": "ann",
        **timestamps,
        **changed,
    }


def make_envelope(number: int = 1, player_id: str = "p", **changed) -> dict:
    return {
        "id": f"e{number:04d}",
        "operation_type": "update",
        "namespace": {"database": "game", "collection": "players"},
        "document_key": {"_id": player_id},
        "full_document": make_document(player_id, score=number),
        "cluster_time": {"T": START_SECONDS + number, "I": 1},
        **changed,
    }


def message(offset: int, value: dict | str | bytes | None, **changed) -> dict:
    key = value.get("id") if isinstance(value, dict) else None
    payload = compact_json(value) if isinstance(value, dict) else value
    return {
        **dict(
            msg_offset=offset,
            partition_id=0,
            topic="changes",
            published_at=at(offset % 10_000),
        ),
        "msg_key": key.encode() if isinstance(key, str) else None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        **changed,
    }


def change(number: int, player_id: str = "p", **changed) -> dict:
    """Build the change event that the capture job converts to `make_envelope(number, player_id)`."""
    return {
        "raw_id": compact_json({"_data": f"e{number:04d}"}),
        "operation_type": "update",
        "ns": {"db": "game", "coll": "players"},
        "cluster_time": {"t": START_SECONDS + number, "i": 1},
        "document_key": compact_json({"_id": player_id}),
        "full_document": compact_json(make_document(player_id, score=number)),
        **changed,
    }


def sample(seconds: float, metric: str, reading: float | None, **changed) -> dict:
    return (
        dict(
            scraped_at=at(seconds),
            job="apply",
            instance="a",
            metric=metric,
            le="",
            reading=reading,
        )
        | changed
    )


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_rows(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table, simulating a streaming producer."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[table_name], rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    # File stream sources order files by modification time, so each file needs a distinct one.
    time.sleep(0.01)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables, leaving unspecified ones empty."""
    for name in TABLES:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)
