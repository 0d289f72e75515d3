"""Atomic bulk updates to a stored players table.

Each job is safe to rerun after a failure. Batches appended concurrently by the apply job are preserved, but if
it compacts the table first, the bulk job raises `ConcurrentWriteError` and leaves the table unchanged.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_delete
from wakeline.operators import merge, reconciliation
from wakeline.plans.evaluation import cached, freeing_scratch
from wakeline.schemas import PLAYERS, SOURCE_PLAYERS, require_columns
from wakeline.sinks.folded import AppendOnlyTable
from wakeline.sinks.players import PlayersTable
from wakeline.sinks.versioned import VersionedTable, store

TOMBSTONE_RETENTION = timedelta(days=7)


def merge_records(
    target: PlayersTable,
    records: DataFrame,
    merge_strategy: Callable[[DataFrame], DataFrame] = merge.combine_states,
) -> None:
    """Merge `records` into `target` using `merge_strategy`. Skips the write if `records` is empty."""
    require_columns(records, PLAYERS, "records")
    if not records.isEmpty():
        snapshot = target.snapshot()
        with freeing_scratch(records.sparkSession):
            target.rewrite(
                snapshot,
                merge_strategy(merge.build_merge_states(snapshot.states, records)),
            )


def replay_without_overwriting_newer(
    target: PlayersTable, records: DataFrame, report_dir: str
) -> DataFrame:
    """Merge historical `records` without overwriting newer rows.

    Writes and returns the `action` for each id in `records`: inserted, updated or stale.
    """
    require_columns(records, PLAYERS, "records")
    snapshot = target.snapshot()
    with cached(
        merge.combine_unless_stale(merge.build_merge_states(snapshot.states, records))
    ) as merged:
        actions = store(
            merged.filter("action != 'untouched'").select("id", "action"), report_dir
        )
        target.rewrite(snapshot, merged)
    return actions


def purge_tombstones(
    target: PlayersTable,
    records: DataFrame,
    report_dir: str,
    retention: timedelta = TOMBSTONE_RETENTION,
) -> DataFrame:
    """Merge `records` and purge tombstones older than `retention`, relative to the latest `received_at`.

    Writes and returns a report of all tombstones, purged or not, including those from previous runs.
    """
    require_columns(records, PLAYERS, "records")
    snapshot = target.snapshot()
    max_received_at = clock.literal(records.agg(F.max("received_at")).first()[0])
    deleted_at = F.col("latest.cdc_timestamp").alias("deleted_at")
    is_expired = clock.micros_between(
        deleted_at, max_received_at
    ) > clock.duration_micros(retention)
    merged = merge.combine_with_last_username(
        merge.build_merge_states(snapshot.states, records)
    )
    is_tombstone = is_delete("latest.cdc_operation")
    with cached(
        merged.withColumn("purged", is_tombstone & F.coalesce(is_expired, F.lit(False)))
    ) as flagged:
        report_rows = flagged.select(
            "id", deleted_at, "last_username", "purged", is_tombstone.alias("due")
        )
        report = VersionedTable(records.sparkSession, report_dir)
        if report.exists():
            report_rows = _merge_previous_tombstones(report_rows, report.read())
        report.replace(report_rows.filter("due").drop("due"))
        target.rewrite(snapshot, flagged.filter("NOT purged"))
    return report.read()


def _merge_previous_tombstones(
    report_rows: DataFrame, previous_report: DataFrame
) -> DataFrame:
    """Carry over purged rows and tombstone usernames from the previous report, as the target no longer has them."""
    previous_names = previous_report.select(
        "id", F.col("last_username").alias("earlier_name")
    )
    enriched = report_rows.join(previous_names, "id", "left").withColumn(
        "last_username", F.coalesce("last_username", "earlier_name")
    )
    previously_purged = (
        previous_report.filter("purged")
        .join(report_rows, "id", "left_anti")
        .withColumn("due", F.lit(True))
    )
    return enriched.drop("earlier_name").unionByName(previously_purged)


def repair_from_source(
    target: PlayersTable, source: DataFrame, run_time: datetime, log_dir: str
) -> DataFrame:
    """Reconcile `target` with a source export.

    Repairs and the rows they replace are appended to an audit log before the target is updated. Returns that log.
    """
    require_columns(source, SOURCE_PLAYERS, "source export")
    snapshot = target.snapshot()
    with cached(
        reconciliation.build_repairs(source, snapshot.rows, run_time)
    ) as repairs:
        audit_log = AppendOnlyTable(source.sparkSession, log_dir, repairs.schema)
        if not repairs.isEmpty():
            audit_log.add(audit_log.unseen(repairs))
            target.rewrite(snapshot, merge.overwrite_values(snapshot.states, repairs))
    return audit_log.read()
