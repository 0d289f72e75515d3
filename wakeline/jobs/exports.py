"""Export tables derived from the record log for downstream consumers. Each run replaces its output atomically."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wakeline.operators import history, merge, offsets, routing, sketches
from wakeline.plans.evaluation import frees_scratch
from wakeline.schemas import PLAYER_COLUMNS
from wakeline.sinks.versioned import VersionedTable, store


@frees_scratch
def export_history(records: DataFrame, output_dir: str) -> DataFrame:
    """Export every version of each player with its validity interval."""
    return store(history.build_version_history(records), output_dir)


def export_snapshots(
    players: DataFrame,
    records: DataFrame,
    cut_offs: Sequence[datetime],
    output_dir: str,
) -> DataFrame:
    """Export a snapshot of the target table as of each cutoff, with one partition per snapshot."""
    return store(
        merge.build_snapshots_as_of(players, records, cut_offs), output_dir, "as_of"
    )


def export_daily_changes(
    records: DataFrame, players: DataFrame, output_dir: str
) -> DataFrame:
    """Export each player's daily net change, partitioned by day."""
    return store(
        history.compute_daily_net_changes(records, players), output_dir, "change_day"
    )


@frees_scratch
def export_lanes(
    records: DataFrame, output_dir: str, lanes: int = routing.WORKER_COUNT
) -> DataFrame:
    """Export records partitioned by writer lane. Reading a lane's files in name order preserves per-player order."""
    sorted_records = routing.assign_player_lanes(records, lanes).orderBy(
        "lane", "id", "seq_no"
    )
    table = VersionedTable(records.sparkSession, output_dir, "lane")
    table.replace(sorted_records)
    return table.read()


@frees_scratch
def export_redrive(
    records: DataFrame, batches: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return `lost_events`, and write the subset that should be replayed to `redrive`."""
    lost_events = store(
        offsets.find_lost_events(records, batches), f"{output_dir}/lost_events"
    )
    store(
        lost_events.filter("redrive").select(*PLAYER_COLUMNS), f"{output_dir}/redrive"
    )
    return lost_events


def update_player_sketches(records: DataFrame, output_dir: str) -> DataFrame:
    """Write a sketch for each day in `records`, which must contain complete days, and return all stored sketches.

    Sketches for earlier days are retained, so a daily run only needs to read the new day.
    """
    table = VersionedTable(records.sparkSession, output_dir, "received_day")
    table.replace_partitions(sketches.build_daily_player_sketches(records))
    return table.read()
