"""Exercise apply job shutdown during a simulated outage. Run this against a copy of the target table."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.evaluation import frees_scratch, allocate_scratch_folder
from wakeline.plans.grouping import build_bitmaps, bitmap_cardinality
from wakeline.retry import Result, RetryPolicy
from wakeline.sinks.players import PlayersTable, Snapshot
from wakeline.sinks.versioned import store
from wakeline.streaming.apply import ApplyJob
from wakeline.streaming.runner import RunPolicy

DRILL_DEADLINE = timedelta(seconds=1)

# Delay from the start of the first write to the stop signal, well within the first retry backoff.
_REACTION_SECONDS = 0.1


@dataclass(frozen=True)
class OutageRetryPolicy(RetryPolicy):
    """Inject faults through the retry policy, which wraps all writes. Writes fail, or hang until `over` is set."""

    hangs: bool = False
    over: threading.Event = field(default_factory=threading.Event)

    def run(
        self, action: Callable[[], Result], stop_event: threading.Event | None = None
    ) -> Result:
        def simulate_failure() -> Result:
            threading.Timer(_REACTION_SECONDS, stop_event.set).start()
            if self.hangs:
                self.over.wait()
            raise ConnectionError("the stores are out of reach for this drill")

        return super().run(simulate_failure, stop_event)


@frees_scratch
def rehearse(
    stream: DataFrame,
    messages: DataFrame,
    commit_log: DataFrame,
    target: PlayersTable,
    output_dir: str,
    deadline: timedelta = DRILL_DEADLINE,
) -> DataFrame:
    """Run the apply job on a `stream` of `messages` three times: with failing, hanging and normal writes.

    The runs share only the target and the committed offsets. Writes and returns a `report` per run and partition.
    """
    spark = stream.sparkSession
    baseline = target.snapshot()
    reports = []

    def run_scenario(policy: RetryPolicy) -> None:
        job = ApplyJob(
            spark,
            target,
            allocate_scratch_folder(spark, "apply"),
            retry=policy,
            commits_dir=f"{output_dir}/commits",
        )
        job.take_over(commit_log)
        outcome = job.run(stream, RunPolicy(deadline=deadline))
        reports.append(
            _count_pending_messages(messages, job.commits.read()).select(
                F.lit(len(reports) + 1).alias("run_no"),
                "partition_id",
                F.lit(outcome.value).alias("outcome"),
                "committed_offset",
                "waiting",
                F.lit(_count_changed_rows(baseline, target.snapshot()))
                .cast("bigint")
                .alias("changed_players"),
            )
        )

    run_scenario(OutageRetryPolicy())
    hanging_policy = OutageRetryPolicy(hangs=True)
    try:
        run_scenario(hanging_policy)
    finally:
        hanging_policy.over.set()
    run_scenario(RetryPolicy())
    return store(reduce(DataFrame.union, reports), f"{output_dir}/report")


def _count_pending_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    committed = commits.select(
        "partition_id", F.col("msg_offset").alias("committed_offset")
    )
    joined = messages.join(committed, "partition_id", "left")
    flagged = joined.withColumn(
        "waits", F.expr("committed_offset IS NULL OR msg_offset > committed_offset")
    )
    bitmaps = build_bitmaps(flagged, [*committed.columns, "waits"], "msg_offset")
    return bitmaps.groupBy(*committed.columns).agg(
        bitmap_cardinality(F.col("waits")).alias("waiting")
    )


def _count_changed_rows(baseline: Snapshot, current: Snapshot) -> int:
    return (
        0
        if current.parts == baseline.parts
        else current.rows.subtract(baseline.rows).count()
    )
