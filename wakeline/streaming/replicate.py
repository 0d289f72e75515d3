"""End-to-end replication pipeline: the capture and apply jobs, connected by a topic."""

import threading
from collections import Counter
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.reconciliation import apply_replication_defaults
from wakeline.retry import RetryInterruptedError, RetryPolicy
from wakeline.settings import require_settings
from wakeline.sinks.players import Target
from wakeline.sinks.topics import FolderTopic
from wakeline.streaming.apply import ApplyJob
from wakeline.streaming.capture import CaptureJob
from wakeline.streaming.runner import ContinuousRunPolicy, RunOutcome, RunPolicy

# Counters for the four possible final outcomes of an event.
_OUTPUT_COUNTERS = (
    "events_quarantined",
    "dead_letters",
    "control_events",
    "messages_consumed",
)


class EventReconciliationError(RuntimeError):
    """Raised when more events were read than the output counters account for.

    The reverse is allowed, since the apply job reprocesses messages after losing its checkpoint.
    """


class ReplicationPipeline:
    """Keeps `target` in sync with a change stream. Each stage resumes independently after a restart."""

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        state_dir: str,
        retry: RetryPolicy = RetryPolicy(),
    ):
        require_settings(target=target, state_dir=state_dir)
        self.target = target
        self.topic = FolderTopic(spark, "changes", f"{state_dir}/topic")
        self.capture = CaptureJob(
            spark, self.topic, f"{state_dir}/capture", retry=retry
        )
        self.apply = ApplyJob(spark, target, f"{state_dir}/apply", retry=retry)

    def load_export(self, source_players: DataFrame) -> None:
        """Bootstrap a new replica from a source export. An existing replica is left unchanged."""
        cdc_defaults = {
            "cdc_operation": F.lit("insert"),
            "cdc_timestamp": clock.literal(None),
        }
        self.target.create(
            apply_replication_defaults(source_players).withColumns(cdc_defaults)
        )

    def run(self, changes: DataFrame, run_policy: RunPolicy | None = None) -> Counter:
        """Replicate `changes`, drain the topic, and return the combined counters of both stages.

        Raises `RetryInterruptedError` if stopped with work remaining. The next run resumes that work.
        """
        if isinstance(run_policy, ContinuousRunPolicy):
            self._follow(changes, run_policy)
            self._drain_topic(run_policy.deadline)
        else:
            _require_outcome(RunOutcome.DRAINED, self.capture.run(changes, run_policy))
            _require_outcome(
                RunOutcome.DRAINED, self.apply.run(self.topic.stream(), run_policy)
            )
        return self.check_accounts()

    def check_accounts(self) -> Counter:
        totals = self.capture.counters.totals() + self.apply.counters.totals()
        if totals["events_read"] > sum(totals[name] for name in _OUTPUT_COUNTERS):
            raise EventReconciliationError(str(dict(totals)))
        return totals

    def _follow(self, changes: DataFrame, run_policy: ContinuousRunPolicy) -> None:
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(self.capture.run, changes, run_policy),
                pool.submit(self.apply.run, self.topic.stream(), run_policy),
            ]
            try:
                wait(futures, return_when=FIRST_COMPLETED)
            finally:
                run_policy.stop.set()
        for outcome in [future.result() for future in futures]:
            _require_outcome(RunOutcome.STOPPED, outcome)

    def _drain_topic(self, timeout: timedelta) -> None:
        """Apply the messages remaining in the topic, stopping once the shutdown timeout expires."""
        drain_policy = RunPolicy(deadline=timedelta(0))
        stop_timer = threading.Timer(timeout.total_seconds(), drain_policy.stop.set)
        stop_timer.start()
        try:
            _require_outcome(
                RunOutcome.DRAINED, self.apply.run(self.topic.stream(), drain_policy)
            )
        finally:
            stop_timer.cancel()


def _require_outcome(expected: RunOutcome, actual: RunOutcome) -> None:
    if actual != expected:
        raise RetryInterruptedError(f"a stage ended as {actual} with work left")
