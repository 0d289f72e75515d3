"""Rebuild the players table from archived change events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import merge
from wakeline.operators.messages import (
    CONTROL,
    DEAD,
    RECORD_COLUMNS,
    VALID,
    control_event_columns,
    with_content,
)
from wakeline.plans.evaluation import cached, use_all_cores
from wakeline.schemas import SOURCE_ORDER
from wakeline.settings import require_settings
from wakeline.sinks.versioned import write_tables
from wakeline.sources.archive import parse_line_content, read_lines

_UNREADABLE = "unreadable"


@dataclass(frozen=True)
class BackfillResult:
    """Output tables of a backfill, each stored in a subdirectory of the same name."""

    players: DataFrame
    bad_lines: DataFrame
    dead_letters: DataFrame
    control_events: DataFrame


def backfill(spark: SparkSession, archive_dir: str, output_dir: str) -> BackfillResult:
    """Apply all events from the JSON Lines files in `archive_dir` to an empty table.

    Each line is parsed once and validated like a topic message. A rerun fully overwrites all four tables.
    """
    require_settings(archive_dir=archive_dir, output_dir=output_dir)
    route, line = F.col("route"), F.col("line")
    events = (
        with_content(
            use_all_cores(read_lines(spark, archive_dir)), parse_line_content(line)
        )
        .withColumn(
            "route", F.when(F.col("content").isNull(), _UNREADABLE).otherwise(route)
        )
        .withColumn("line", F.when(route.isin(_UNREADABLE, DEAD), line))
        .select(
            "file_name",
            line,
            route,
            "reason",
            "ns_database",
            "ns_collection",
            *RECORD_COLUMNS
        )
    )
    with cached(events):
        tables = write_tables(
            output_dir,
            players=merge.states_to_player_rows(
                merge.reduce_records(events.filter(route == VALID), SOURCE_ORDER)
            ),
            bad_lines=events.filter(route == _UNREADABLE).select("file_name", line),
            dead_letters=events.filter(route == DEAD).select(
                "file_name", line, "reason"
            ),
            control_events=events.filter(route == CONTROL).select(
                "file_name", *control_event_columns()
            ),
        )
    return BackfillResult(**tables)
