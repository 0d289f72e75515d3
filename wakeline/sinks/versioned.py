"""A versioned Parquet table with atomic commits."""

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.plans.evaluation import run_concurrently
from wakeline.sinks.files import ConcurrentWriteError, Folder, CommitLog
from wakeline.sources.tables import create_empty_df

RETENTION = timedelta(hours=6)


def partition_value(part: str) -> str:
    """Parse the partition value from a part's path. Return an empty string if the table is unpartitioned."""
    return unquote(part.partition("/")[2].partition("=")[2])


class VersionedTable:
    """A table of immutable Parquet directories (parts) and a commit log listing the parts in each version.

    A failed write only leaves an unreferenced directory, so it is safe to retry. A write with the same
    `tag` as the most recent tagged write is treated as a replay and skipped.

    Parts written and later replaced by this instance are deleted after `retention`, giving active readers
    time to finish. Parts from other runs are never deleted; use `retired_parts` to list them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._journal = CommitLog(spark, self.folder / "_versions")
        self._partition_by = partition_by
        self._retention = retention
        self._own_parts: set[str] = set()
        self._retired_at: dict[str, float] = {}

    @property
    def version(self) -> int:
        """The current version, or 0 before the first write."""
        return self._journal.latest()[0]

    @property
    def parts(self) -> list[str]:
        """The data directories in the current version, oldest first."""
        return self._journal.current().get("parts", [])

    def exists(self) -> bool:
        return self.version > 0

    def has_applied(self, tag: str | None) -> bool:
        return tag is not None and self._journal.current().get("tag") == tag

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the current version, or only the given parts. Later writes are not visible."""
        entry = self._journal.current()
        if not entry:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return self._read(
            entry["parts"] if parts is None else parts,
            StructType.fromJson(entry["schema"]),
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows from the most recent tagged write."""
        return self.read(self._journal.current().get("tagged_parts", []))

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        self.replace(rows, tag, parts=())

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        parts: Collection[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table, or the given parts, with `rows`. Fail if another writer replaced them first.

        `check` validates the written rows before they become visible and can raise to abort the commit.
        """
        if self.has_applied(tag):
            return
        replaced_parts = self.parts if parts is None else parts
        new_parts = self._write(rows)
        if check:
            check(self._read(new_parts, rows.schema))
        self._commit(new_parts, set(replaced_parts), rows.schema, tag)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        existing_parts = self.parts
        new_parts = self._write(rows)
        affected_partitions = set(map(partition_value, new_parts))
        self._commit(
            new_parts,
            {
                part
                for part in existing_parts
                if partition_value(part) in affected_partitions
            },
            rows.schema,
            None,
        )

    def retired_parts(self) -> list[str]:
        """List the write directories not referenced by the current version, for manual cleanup."""
        referenced_dirs = {part.partition("/")[0] for part in self.parts}
        return [
            self.folder / name
            for name in self.folder.find("write=*")
            if name not in referenced_dirs
        ]

    def _read(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self.folder / part for part in parts)).select(
            *schema.names
        )

    def _write(self, rows: DataFrame) -> list[str]:
        name = f"write=w{uuid.uuid4().hex}"
        rows.write.parquet(self.folder / name, partitionBy=self._partition_by)
        parts = (
            [f"{name}/{subdir}" for subdir in self.folder.find(f"{name}/*=*")]
            if self._partition_by
            else [name]
        )
        self._own_parts.update(parts)
        return parts

    def _commit(
        self,
        new_parts: list[str],
        replaced_parts: set[str],
        schema: StructType,
        tag: str | None,
    ) -> None:
        def build_next_entry(entry: dict) -> dict:
            parts = entry.get("parts", [])
            if not replaced_parts.issubset(parts):
                raise ConcurrentWriteError(
                    f"{self.folder.path} was rewritten in the meantime"
                )
            tag_metadata = {"tag": tag, "tagged_parts": new_parts} if tag else {}
            retained_parts = [part for part in parts if part not in replaced_parts]
            return {
                **entry,
                **tag_metadata,
                "parts": retained_parts + new_parts,
                "schema": schema.jsonValue(),
            }

        self._remove_retired(
            self._own_parts.difference(self._journal.update(build_next_entry)["parts"])
        )

    def _remove_retired(self, retired_parts: set[str]) -> None:
        now = time.monotonic()
        for part in retired_parts:
            if (
                now - self._retired_at.setdefault(part, now)
                >= self._retention.total_seconds()
            ):
                self.folder.discard(part)
                self._own_parts.remove(part)
                del self._retired_at[part]


def store(
    rows: DataFrame, output_dir: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `output_dir` with `rows` and read it back."""
    table = VersionedTable(rows.sparkSession, output_dir, partition_by)
    # Rebalance to avoid small files while letting adaptive query execution split skewed partitions.
    table.replace(rows.hint("rebalance", partition_by) if partition_by else rows)
    return table.read()


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently with `store`, each to `<output_dir>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(store, rows, f"{output_dir}/{name}") for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))
