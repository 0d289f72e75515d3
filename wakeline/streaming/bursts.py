"""Detect bursts of changes to a single player, which a writer could coalesce into one write.

Spark's session windows would require a watermark, which drops late records, and would send a hot key to a
single task. Instead, each micro-batch is merged with the one-row summaries of nearby bursts, so a long-running
burst is not re-sorted on every batch. A change log ensures that each event is counted once.

Both tables are partitioned by day. A multi-day burst is stored under the day whose index has the most trailing
zero bits, as in an interval tree. Finding the bursts that cover a given day then takes O(log n) partitions.
"""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.operations import is_delete
from wakeline.plans.evaluation import cached, materialize
from wakeline.plans.grouping import aggregate_by_text
from wakeline.plans.intervals import with_session_start
from wakeline.plans.ordered import OrderedGroups, max_before, previous_value
from wakeline.plans.spans import DAY, Span, overlaps_any, compute_time_spans
from wakeline.sinks.folded import UpsertTable, AppendOnlyTable
from wakeline.streaming.runner import RunPolicy, run_batches

BURST_GAP = timedelta(minutes=5)

_BURST_KEY = ["id", "first_at"]

# Day indexes start at year 1 so that they are never negative.
_DAY_BITS = date.max.toordinal().bit_length()
_FIRST_DAY = -clock.EPOCH.toordinal()


def track_bursts(
    records: DataFrame,
    state_dir: str,
    pace: RunPolicy | None = None,
    gap: timedelta = BURST_GAP,
) -> DataFrame:
    """Maintain one row per burst: a sequence of a player's changes, each at most `gap` after the previous one."""
    event_time = F.col("cdc_timestamp").alias("first_at")
    changes = records.select(
        "id", "event_id", event_time, is_delete().alias("has_delete")
    )
    change_log = AppendOnlyTable(
        records.sparkSession,
        f"{state_dir}/changes",
        changes.schema,
        timed_by="first_at",
    )
    bursts = UpsertTable(
        records.sparkSession,
        f"{state_dir}/bursts",
        [*_BURST_KEY, "filed_at"],
        timed_by="filed_at",
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # Materialize instead of caching: each step of an ordered scan would reshuffle cached rows.
        batch = materialize(batch, "changes")
        if not bursts.exists():
            bursts.upsert(_add_partition_time(_find_bursts(batch, gap)), tag)
        elif not bursts.has_applied(tag):
            _extend(bursts, change_log, batch, gap, tag)
        # Write the change log last, so that every logged event has already been counted.
        change_log.add(batch, tag)

    run_batches(changes, process_batch, f"{state_dir}/checkpoint", pace)
    result = bursts.read() if bursts.exists() else _find_bursts(change_log.read(), gap)
    return result.select(*_BURST_KEY, "last_at", "events", "has_delete")


def _add_partition_time(bursts: DataFrame) -> DataFrame:
    """Add `filed_at`: the burst's start time, or the start of its partition day if it spans multiple days."""
    first_day, last_day = (
        clock.period_index(F.col(name), DAY) - _FIRST_DAY
        for name in ("first_at", "last_at")
    )
    highest_diff_bit = F.pow(
        F.lit(2), F.length(F.bin(first_day.bitwiseXOR(last_day))) - 1
    ).cast("bigint")
    midnight = clock.from_micros(
        (last_day - last_day % highest_diff_bit + _FIRST_DAY)
        * clock.duration_micros(DAY)
    )
    return bursts.withColumn(
        "filed_at", F.when(first_day == last_day, F.col("first_at")).otherwise(midnight)
    )


def _get_partition_spans(spans: list[Span]) -> list[Span]:
    """Return the `filed_at` ranges that may contain bursts overlapping `spans`.

    These are the full days covered by `spans`, plus the midnights of their ancestor days in the interval tree.
    """
    day_us = clock.duration_micros(DAY)
    boundary_days = {
        day - _FIRST_DAY for span in spans for day in (span.days[0], span.days[-1])
    }
    candidate_days = {
        ((day >> bits | 1) << bits) + _FIRST_DAY
        for day in boundary_days
        for bits in range(_DAY_BITS)
    }
    midnights = [
        Span(day * day_us, day * day_us)
        for day in candidate_days
        if not any(day in span.days for span in spans)
    ]
    return [
        Span(span.days.start * day_us, span.days.stop * day_us - 1) for span in spans
    ] + midnights


def _extend(
    bursts: UpsertTable,
    change_log: AppendOnlyTable,
    batch: DataFrame,
    gap: timedelta,
    tag: str,
) -> None:
    spans = compute_time_spans(batch, "first_at", reach=gap)
    # Bursts only grow, so if one revision passes this filter, all later revisions do too.
    nearby = bursts.stored(_get_partition_spans(spans)).filter(
        overlaps_any(F.col("first_at"), F.col("last_at"), spans)
    )
    with cached(
        bursts.current(nearby.join(batch, "id", "left_semi"))
    ) as affected_bursts:
        # Event ids tend to increase over time, so this lower bound lets the scan skip most of a long burst.
        is_recent = F.col("event_id") >= batch.agg(F.min("event_id")).first()[0]
        redelivered = (
            _read_changes_for_bursts(change_log, affected_bursts)
            .filter(is_recent)
            .join(batch, ["id", "event_id"], "left_semi")
        )
        inputs = (
            _to_point_bursts(batch, counted=False),
            _to_point_bursts(redelivered, counted=True),
            affected_bursts,
        )
        intervals = materialize(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs),
            "pieces",
        )
        with cached(_sessionize(intervals, gap)) as sessions:
            updated = _correct_event_counts(
                _aggregate_sessions(sessions),
                sessions.filter("events IS NOT NULL"),
                change_log,
            )
            bursts.upsert(_add_partition_time(updated), tag, removing=affected_bursts)


def _correct_event_counts(
    updated: DataFrame, old_bursts: DataFrame, change_log: AppendOnlyTable
) -> DataFrame:
    """Subtract events that were double-counted when a late record merged existing bursts.

    Bursts can only share an event if their event id ranges overlap. That is rare, and the change log is read only
    when it happens.
    """
    by_range = OrderedGroups(
        old_bursts, ["id", "session_start"], ["least_event", "first_at"]
    )
    overlaps = by_range.scan(
        old_bursts, reach=max_before(F.col("greatest_event"))
    ).filter("reach >= least_event")
    min_event_id, max_event_id = overlaps.agg(
        F.min("least_event"), F.max(F.least("reach", "greatest_event"))
    ).first()
    if min_event_id is None:
        return updated
    candidates = old_bursts.join(overlaps, ["id", "session_start"], "left_semi")
    changes = _read_changes_for_bursts(change_log, candidates).filter(
        F.col("event_id").between(min_event_id, max_event_id)
    )
    start_markers = candidates.select(
        *_BURST_KEY, F.struct("first_at", "last_at", "session_start").alias("opens")
    )
    duplicate_counts = (
        OrderedGroups(changes, ["id"], ["first_at", "event_id"])
        .scan(
            changes.unionByName(start_markers, allowMissingColumns=True),
            burst=previous_value(F.col("opens")),
        )
        .filter("event_id IS NOT NULL AND first_at <= burst.last_at")
        .groupBy("id", F.col("burst.session_start").alias("first_at"))
        .agg(
            (
                F.count_distinct("event_id", "burst.first_at")
                - F.count_distinct("event_id")
            ).alias("surplus")
        )
    )
    corrected_count = F.col("events") - F.coalesce("surplus", F.lit(0))
    return (
        updated.join(duplicate_counts, _BURST_KEY, "left")
        .withColumn("events", corrected_count)
        .drop("surplus")
    )


def _read_changes_for_bursts(
    change_log: AppendOnlyTable, bursts: DataFrame
) -> DataFrame:
    """Read all logged changes in `bursts`. The result may include other changes for the same players."""
    return change_log.stored(compute_time_spans(bursts, "first_at", "last_at")).join(
        bursts, "id", "left_semi"
    )


def _find_bursts(changes: DataFrame, gap: timedelta) -> DataFrame:
    return _aggregate_sessions(
        _sessionize(_to_point_bursts(changes, counted=False), gap)
    )


def _to_point_bursts(changes: DataFrame, counted: bool) -> DataFrame:
    """Convert changes to zero-length bursts. `counted` indicates whether a stored burst already includes them."""
    bounds = {
        "last_at": F.col("first_at"),
        "least_event": F.col("event_id"),
        "greatest_event": F.col("event_id"),
    }
    return changes.withColumns(
        {**bounds, "events": F.lit(None).cast("bigint"), "counted": F.lit(counted)}
    )


def _sessionize(intervals: DataFrame, gap: timedelta) -> DataFrame:
    return with_session_start(
        intervals, ["id"], ["first_at", "event_id"], gap, until="last_at"
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate each session's changes and existing bursts into a single burst.

    `events` is overcounted if existing bursts in the same session share events.
    """
    # A change's event id range is just its own id. Grouping by the range avoids the sort that string min/max needs.
    group_keys = (
        "id",
        F.col("session_start").alias("first_at"),
        "event_id",
        "least_event",
        "greatest_event",
    )
    events = sessions.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in ("last_at", "has_delete", "counted")),
        F.sum("events").alias("old_events"),
    )
    return aggregate_by_text(
        events,
        _BURST_KEY,
        F.max("last_at").alias("last_at"),
        (
            F.coalesce(F.sum("old_events"), F.lit(0)) + F.count_if(~F.col("counted"))
        ).alias("events"),
        *(F.max(name).alias(name) for name in ("has_delete", "greatest_event")),
        F.min("least_event").alias("least_event"),
    ).filter("events > 0")
