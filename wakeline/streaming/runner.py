"""Helpers for starting, draining and stopping streaming queries."""

import threading
from collections.abc import Callable
from concurrent.futures import wait
from dataclasses import dataclass, field
from datetime import timedelta
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions import clock
from wakeline.plans.evaluation import freeing_scratch, run_in_background
from wakeline.retry import RetryInterruptedError
from wakeline.session import default_settings
from wakeline.sinks.files import WriteFence, CommitLog
from wakeline.sinks.folded import UpsertTable
from wakeline.sources.tables import create_empty_df

# Late rows are never dropped, so state grows with the data and must be stored on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STOP_POLL_SECONDS = 0.05

SHUTDOWN_DEADLINE = timedelta(seconds=30)

# Called with a micro-batch and its tag. A replayed batch keeps its tag, which sinks use for idempotent writes.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True, kw_only=True)
class RunPolicy:
    """Process all available input and return, unless `stop` is set first.

    After a stop, the in-flight write must finish within `deadline`. Otherwise it is abandoned and cannot commit.
    """

    stop: threading.Event = field(default_factory=threading.Event)
    deadline: timedelta = SHUTDOWN_DEADLINE


@dataclass(frozen=True)
class ContinuousRunPolicy(RunPolicy):
    """Trigger a micro-batch every `interval` until `stop` is set."""

    interval: timedelta


class RunOutcome(StrEnum):
    """How a run ended. `INTERRUPTED` and `DEADLINE_EXCEEDED` leave a batch uncommitted, which the next run replays."""

    DRAINED = "drained"
    STOPPED = "stopped"
    INTERRUPTED = "interrupted"
    DEADLINE_EXCEEDED = "deadline_exceeded"


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    run_policy: RunPolicy | None = None,
    on_caught_up: Callable[[], object] | None = None,
    mode: str = "append",
) -> RunOutcome:
    """Call `handler` on each micro-batch. Progress is committed only after the handler returns.

    File read order is not guaranteed, so a later batch may contain earlier rows. `on_caught_up` is called each
    time all input available as of some point in time has been processed. `mode` is Spark's output mode.
    """
    return _StreamingRun(
        stream.sparkSession, checkpoint, run_policy, on_caught_up
    ).handle_batches(stream, handler, mode)


def run_aggregate(
    aggregate: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    run_policy: RunPolicy | None = None,
    after_batch: Callable[[str], object] | None = None,
) -> DataFrame:
    """Run a streaming aggregation, upsert each micro-batch's updated rows into `table`, and return its contents.

    `after_batch` is called with the batch tag once `table` is up to date.
    """

    def process_batch(updates: DataFrame, tag: str) -> None:
        if table.has_applied(tag):
            materialize_replayed_batch(updates)
        else:
            table.upsert(updates, tag)
        if after_batch:
            after_batch(tag)

    _StreamingRun(aggregate.sparkSession, checkpoint, run_policy).handle_batches(
        aggregate, process_batch, "update"
    )
    return (
        table.read()
        if table.exists()
        else create_empty_df(aggregate.sparkSession, aggregate.schema)
    )


def materialize_replayed_batch(batch: DataFrame) -> None:
    """Evaluate an already-written batch with the no-op sink, so that Spark's state store is still updated."""
    batch.write.format("noop").mode("append").save()


def run_to_parquet(
    stream: DataFrame, path: str, checkpoint: str, run_policy: RunPolicy | None = None
) -> DataFrame:
    """Append a stream to Spark's exactly-once Parquet sink at `path`, and return the resulting dataset."""
    spark = stream.sparkSession
    _StreamingRun(spark, checkpoint, run_policy).write(
        stream.writeStream.format("parquet").option("path", path)
    )
    return spark.read.schema(stream.schema).parquet(path)


def get_or_init_start_position(
    spark: SparkSession, checkpoint: str, resolve_start: Callable[[], dict]
) -> dict:
    """Return the query's start position, which is resolved on the first run and stored with the checkpoint.

    A restart must apply the same input filter as the first run. Filtering on later progress would drop
    rows that arrive out of order.
    """
    commit_log = CommitLog(spark, f"{checkpoint}/start")
    return commit_log.current() or commit_log.add(resolve_start())


class _StreamingRun:
    """A single run of a streaming job, controlled by a `RunPolicy`."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        run_policy: RunPolicy | None,
        on_caught_up: Callable[[], object] | None = None,
    ):
        self._spark = spark
        self._checkpoint = checkpoint
        self._pace = run_policy or RunPolicy()
        self._caught_up = on_caught_up
        self._in_batch = threading.Lock()
        self._cut_short: RunOutcome | None = None
        self._has_failed = False

    def handle_batches(
        self, stream: DataFrame, handler: BatchHandler, mode: str
    ) -> RunOutcome:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with self._in_batch:
                if self._pace.stop.is_set():
                    raise self._ending(RunOutcome.STOPPED)
                self._attend(partial(handler, batch, f"{batch_id:012d}-{query_id}"))

        return self.write(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def write(self, writer: DataStreamWriter) -> RunOutcome:
        try:
            if isinstance(self._pace, ContinuousRunPolicy) and not self._caught_up:
                return self._query(
                    writer.trigger(
                        processingTime=f"{clock.duration_micros(self._pace.interval)} microseconds"
                    )
                )
            return self._drain(writer.trigger(availableNow=True))
        except Exception:
            if not self._cut_short:
                raise
            return self._cut_short

    def _drain(self, writer: DataStreamWriter) -> RunOutcome:
        """Process the backlog once, or repeatedly under a `ContinuousRunPolicy`."""
        while (outcome := self._query(writer)) == RunOutcome.DRAINED:
            if self._caught_up:
                self._attend(self._caught_up)
            if not isinstance(self._pace, ContinuousRunPolicy):
                break
            if self._pace.stop.wait(self._pace.interval.total_seconds()):
                return RunOutcome.STOPPED
        return outcome

    def _query(self, writer: DataStreamWriter) -> RunOutcome:
        with default_settings(self._spark, _STATE_STORE_DEFAULTS):
            query = writer.option("checkpointLocation", self._checkpoint).start()
        try:
            while not query.awaitTermination(_STOP_POLL_SECONDS):
                if self._pace.stop.is_set():
                    with self._in_batch:
                        if not self._has_failed:
                            return self._cut_short or RunOutcome.STOPPED
            return RunOutcome.DRAINED
        finally:
            query.stop()

    def _attend(self, action: Callable[[], object]) -> None:
        """Run `action` on a background thread so it can be abandoned at shutdown. Raises if it does not complete."""
        fence, stop_event = WriteFence(), self._pace.stop

        def run_with_fence() -> None:
            with fence.enclosing(), freeing_scratch(self._spark):
                action()

        future = run_in_background(self._spark, run_with_fence)
        while not (future.done() or stop_event.is_set()):
            wait([future], _STOP_POLL_SECONDS)
        if wait([future], self._pace.deadline.total_seconds()).not_done:
            fence.close()
            raise self._ending(RunOutcome.DEADLINE_EXCEEDED)
        if isinstance(future.exception(), RetryInterruptedError):
            raise self._ending(RunOutcome.INTERRUPTED)
        self._has_failed = future.exception() is not None
        future.result()

    def _ending(self, outcome: RunOutcome) -> Exception:
        self._cut_short = outcome
        return RetryInterruptedError(f"the run ends as {outcome}")
