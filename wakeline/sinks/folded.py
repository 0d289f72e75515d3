"""Merge-on-read tables, whose write cost scales with batch size rather than table size.

Batches are appended, readers merge rows by key, and compaction persists the merged result.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions import clock
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.spans import DAY, Span, overlaps_any, compute_time_spans
from wakeline.sinks.versioned import RETENTION, VersionedTable, partition_value
from wakeline.sources.tables import create_empty_df

# Number of parts at which a table, or a daily partition, is compacted.
MAX_PARTS = 24

_DAY_COLUMN = "epoch_day"


class MergeOnReadTable(ABC):
    """Base data plus a log of appended batches, stored in a `VersionedTable`.

    If `timed_by` is set, the table is partitioned by day and reads can prune partitions by time span.
    It must name a timestamp column whose value never changes for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timed_by: str | None = None,
        max_parts: int = MAX_PARTS,
        retention: timedelta = RETENTION,
    ):
        self.table = VersionedTable(
            spark, path, _DAY_COLUMN if timed_by else None, retention
        )
        self._timed_by = timed_by
        self._max_parts = max_parts

    @abstractmethod
    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows, preserving the storage schema. Merging incrementally must equal merging in one pass."""

    def exists(self) -> bool:
        return self.table.exists()

    def has_applied(self, tag: str) -> bool:
        return self.table.has_applied(tag)

    def stored(self, spans: Sequence[Span] | None = None) -> DataFrame:
        """Return the unmerged rows, optionally filtered to `spans`."""
        if spans is None:
            return self._read(None)
        day_by_part = {part: int(partition_value(part)) for part in self.table.parts}
        spans = [
            span
            for span in spans
            if any(day in span.days for day in day_by_part.values())
        ]
        parts = [
            part
            for part, day in day_by_part.items()
            if any(day in span.days for span in spans)
        ]
        timestamp = F.col(self._timed_by)
        return self._read(parts).filter(overlaps_any(timestamp, timestamp, spans))

    def add(self, rows: DataFrame, tag: str | None = None) -> None:
        """Compact partitions that have reached the part limit, then append `rows` in the storage schema."""
        if self.has_applied(tag):
            return
        partitions = groupby(
            sorted(self.table.parts, key=partition_value), partition_value
        )
        self._compact(
            [part for _, parts in partitions for part in self._due(list(parts))]
        )
        self.table.append(self._with_day(rows), tag)

    def compact(self) -> None:
        """Compact all parts into a new base and retire them. Query results are unchanged."""
        self._compact(self.table.parts)

    def _due(self, parts: list[str]) -> list[str]:
        """Select the parts to compact once the part limit is reached.

        Start at the first part no larger than all later parts combined, or else take the last two.
        This avoids repeatedly rewriting a large base.
        """
        if len(parts) < self._max_parts:
            return []
        sizes = [self.table.folder.size(part) for part in parts]
        candidate_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return parts[next(candidate_indices, -2) :]

    def _compact(self, parts: list[str]) -> None:
        if parts:
            self.table.replace(
                self._with_day(self._fold(self._read(parts))), parts=parts
            )

    def _read(self, parts: Sequence[str] | None) -> DataFrame:
        return self.table.read(parts).drop(_DAY_COLUMN)

    def _with_day(self, rows: DataFrame) -> DataFrame:
        if not self._timed_by:
            return rows
        timestamp = F.col(self._timed_by)
        # Keep each file's time range narrow so that min/max statistics enable data skipping.
        return (
            rows.withColumn(_DAY_COLUMN, clock.period_index(timestamp, DAY))
            .hint("rebalance", _DAY_COLUMN)
            .sortWithinPartitions(_DAY_COLUMN, timestamp)
        )


class AppendOnlyTable(MergeOnReadTable):
    """An append-only table. Compaction only combines small files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, **options):
        super().__init__(spark, path, **options)
        self._schema = schema

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows

    def add(self, rows: DataFrame, tag: str | None = None) -> None:
        super().add(rows.select(*self._schema.names), tag)

    def unseen(self, rows: DataFrame, spans: Sequence[Span] | None = None) -> DataFrame:
        """Return the distinct `rows` not already in the table. Passing their time `spans` avoids an extra scan."""
        rows = rows.select(*self._schema.names)
        if not self.exists():
            return rows.distinct()
        if spans is None and self._timed_by:
            spans = compute_time_spans(rows, self._timed_by)
        return rows.subtract(self.stored(spans))

    def read(self) -> DataFrame:
        return (
            self.stored()
            if self.exists()
            else create_empty_df(self.table.spark, self._schema)
        )


class UpsertTable(MergeOnReadTable):
    """A table in which each batch upserts or deletes rows by key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], **options):
        super().__init__(spark, path, **options)
        self._keys = list(keys)

    def _fold(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in rows.columns if name not in self._keys))
        latest = F.max_by(values, F.struct("_revision", "_present")).alias("latest")
        return aggregate_by_text(rows, self._keys, latest).select(
            *self._keys, "latest.*"
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.upsert(rows)

    def upsert(
        self, rows: DataFrame, tag: str | None = None, removing: DataFrame | None = None
    ) -> None:
        """Atomically delete the rows in `removing` and then upsert `rows`, which must have unique keys."""
        changes = rows.withColumn("_present", F.lit(True))
        if removing is not None:
            changes = changes.union(removing.select(*rows.columns, F.lit(False)))
        self.add(
            changes.withColumn("_revision", F.lit(self.table.version).cast("bigint")),
            tag,
        )

    def read(self) -> DataFrame:
        return (
            self.current(self.stored())
            if self.table.version > 1
            else self._present(self.stored())
        )

    def current(self, stored_rows: DataFrame) -> DataFrame:
        """Return the current rows from `stored_rows`, which must include the latest revision of each of its keys."""
        return self._present(self._fold(stored_rows))

    def read_last_batch(self) -> DataFrame:
        return self._present(self.table.read_last_batch())

    @staticmethod
    def _present(rows: DataFrame) -> DataFrame:
        return rows.filter("_present").drop("_present", "_revision", _DAY_COLUMN)
