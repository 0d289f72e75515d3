"""Streaming upserts: `ApplyJob` consumes topic messages and `RecordLoader` consumes typed records."""

import threading
import time
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.messages import (
    CONTROL,
    DEAD,
    RECORD_COLUMNS,
    VALID,
    control_event_columns,
    validate,
)
from wakeline.operators.offsets import (
    APPLY_GROUP,
    get_uncommitted_messages,
    get_latest_commits,
)
from wakeline.plans.evaluation import cached, run_concurrently, use_all_cores
from wakeline.plans.spans import DAY, Span, merge_spans_by_day
from wakeline.retry import RetryPolicy
from wakeline.schemas import (
    CONTROL_EVENTS,
    DEAD_LETTERS,
    MESSAGE_POSITION,
    TOPIC_MESSAGES,
    require_columns,
)
from wakeline.settings import require_settings
from wakeline.sinks.files import CommitLog
from wakeline.sinks.folded import AppendOnlyTable
from wakeline.sinks.players import Target
from wakeline.sinks.versioned import VersionedTable
from wakeline.streaming.counters import Counters, get_write_latency_increments
from wakeline.streaming.runner import (
    RunOutcome,
    RunPolicy,
    get_or_init_start_position,
    run_batches,
)


class RecordLoader:
    """Upserts a stream of records into a target.

    Failed writes are retried. If retries are exhausted, the job stops and reprocesses the batch on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        state_dir: str,
        retry: RetryPolicy = RetryPolicy(),
    ):
        require_settings(target=target, state_dir=state_dir)
        self.target, self.retry = target, retry
        self.checkpoint = f"{state_dir}/checkpoint"
        self.counters = Counters(spark, f"{state_dir}/counters")

    def run(
        self, records: DataFrame, run_policy: RunPolicy | None = None
    ) -> RunOutcome:
        run_policy = run_policy or RunPolicy()

        def process_batch(batch: DataFrame, tag: str) -> None:
            if record_count := batch.count():
                self.counters.add(
                    tag,
                    messages_consumed=record_count,
                    **self.write(batch, tag, run_policy.stop),
                )

        self.target.create()
        return run_batches(records, process_batch, self.checkpoint, run_policy)

    def write(
        self, records: DataFrame, tag: str, stop_event: threading.Event | None = None
    ) -> dict[str, float]:
        """Upsert with retries and return the latency counter increments for the successful attempt."""

        def attempt_upsert() -> dict[str, float]:
            start_time = time.monotonic()
            try:
                self.target.upsert(records, tag)
            except Exception:
                self.counters.add(write_errors=1)
                raise
            return get_write_latency_increments(time.monotonic() - start_time)

        return self.retry.run(attempt_upsert, stop_event)


class ApplyJob:
    """Validates messages, upserts the valid ones, and routes dead letters and control events to separate tables.

    `state_dir` holds both tables, the checkpoint, the consumer group's committed offsets and the counters.
    The job resumes from its checkpoint or, if there is none, after the committed offsets. A replacement job
    with no other shared state can read those offsets from `commits_dir`.

    Offsets are committed only after the whole backlog is written, because a later file may contain earlier
    offsets. Set `in_order` for sources ordered within each partition, such as Kafka, to commit every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        state_dir: str,
        group: str = APPLY_GROUP,
        retry: RetryPolicy = RetryPolicy(),
        commits_dir: str | None = None,
        in_order: bool = False,
    ):
        require_settings(target=target, state_dir=state_dir, group=group)
        self._spark = spark
        self._group = group
        self._retry = retry
        self._in_order = in_order
        self._loader = RecordLoader(spark, target, state_dir, retry)
        self._starting_offsets = VersionedTable(
            spark, f"{self._loader.checkpoint}/starting_offsets"
        )
        self._written = CommitLog(spark, f"{self._loader.checkpoint}/written_offsets")
        self.counters = self._loader.counters
        self.dead_letters = AppendOnlyTable(
            spark, f"{state_dir}/dead_letters", DEAD_LETTERS, timed_by="published_at"
        )
        self.control_events = AppendOnlyTable(
            spark,
            f"{state_dir}/control_events",
            CONTROL_EVENTS,
            timed_by="published_at",
        )
        self.commits = VersionedTable(spark, commits_dir or f"{state_dir}/commits")

    def take_over(self, commit_log: DataFrame) -> None:
        """Initialize offsets from the consumer group's latest commits, unless this job already has commits."""
        self.commits.create(
            get_latest_commits(
                commit_log.filter(F.col("consumer_group") == self._group)
            )
        )

    def run(
        self, messages: DataFrame, run_policy: RunPolicy | None = None
    ) -> RunOutcome:
        require_columns(messages, TOPIC_MESSAGES, "topic")
        run_policy = run_policy or RunPolicy()
        commit_offsets = partial(self._commit, run_policy.stop)
        start_position = get_or_init_start_position(
            self._spark, self._loader.checkpoint, self._decide_start
        )

        def process_batch(batch: DataFrame, tag: str) -> None:
            batch = use_all_cores(batch, read_once=True)
            if start_position["after_commits"]:
                batch = get_uncommitted_messages(batch, self._starting_offsets.read())
            with cached(_route_messages(batch)) as routed_messages:
                self._apply(routed_messages, tag, run_policy.stop)
            if self._in_order:
                commit_offsets()

        self._loader.target.create()
        return run_batches(
            messages,
            process_batch,
            self._loader.checkpoint,
            run_policy,
            None if self._in_order else commit_offsets,
        )

    def _decide_start(self) -> dict:
        if self.commits.exists():
            self._starting_offsets.replace(self.commits.read())
        return {"after_commits": self.commits.exists()}

    def _apply(
        self, routed_messages: DataFrame, tag: str, stop_event: threading.Event
    ) -> None:
        route = F.col("route")
        stats = _BatchStats(
            routed_messages, dict(self._written.current().get("offsets", []))
        )
        valid_count, control_count, dead_letter_count = (
            stats.messages[name] for name in (VALID, CONTROL, DEAD)
        )

        def append_new_rows(
            rows: DataFrame, table: AppendOnlyTable, spans: list[Span]
        ) -> None:
            self._retry.run(
                lambda: table.add(table.unseen(rows, merge_spans_by_day(spans)), tag),
                stop_event,
            )

        writes = []
        if valid_count:
            writes.append(
                partial(
                    self._loader.write,
                    routed_messages.filter(route == VALID),
                    tag,
                    stop_event,
                )
            )
        if control_count:
            events = routed_messages.filter(route == CONTROL).select(
                *MESSAGE_POSITION, "published_at", *control_event_columns()
            )
            writes.append(
                partial(
                    append_new_rows, events, self.control_events, stats.spans[CONTROL]
                )
            )
        if dead_letter_count:
            writes.append(
                partial(
                    append_new_rows,
                    routed_messages.filter(route == DEAD),
                    self.dead_letters,
                    stats.spans[DEAD],
                )
            )
        if not writes:
            return
        latency_metrics = run_concurrently(self._spark, *writes)[0] or {}
        self._written.add({"tag": tag, "offsets": list(stats.offsets.items())})
        self.counters.add(
            tag,
            messages_consumed=valid_count,
            control_events=control_count,
            dead_letters=dead_letter_count,
            **latency_metrics,
        )

    def _commit(self, stop_event: threading.Event) -> None:
        """Commit the highest written offset per partition, including dead letters and control events."""
        last_write = self._written.current()
        if not last_write or self.commits.has_applied(last_write["tag"]):
            return
        columns = [
            pa.array(column, pa.int64()) for column in zip(*last_write["offsets"])
        ]
        offsets = self._spark.createDataFrame(
            pa.table(columns, MESSAGE_POSITION)
        ).select(
            F.lit(self._group).alias("consumer_group"),
            *MESSAGE_POSITION,
            clock.literal(clock.utc_now()).alias("committed_at"),
        )
        if self.commits.exists():
            offsets = offsets.unionByName(self.commits.read())
        max_offsets = (
            offsets.coalesce(1)
            .groupBy("consumer_group", "partition_id")
            .agg(
                F.max("msg_offset").alias("msg_offset"),
                F.max("committed_at").alias("committed_at"),
            )
        )
        self._retry.run(
            partial(self.commits.replace, max_offsets, last_write["tag"]), stop_event
        )


class _BatchStats:
    """Batch statistics computed in a single pass: message counts (`messages`) and time `spans` per route,
    and the highest `offsets` seen so far per topic partition."""

    def __init__(self, routed_messages: DataFrame, offsets: dict[int, int]):
        self.messages = Counter()
        self.spans = defaultdict(list)
        self.offsets = offsets
        published_micros = clock.to_micros(F.col("published_at"))
        day = F.when(
            F.col("route") != VALID, clock.period_index(F.col("published_at"), DAY)
        )
        aggregations = (
            F.count("*"),
            F.max("msg_offset"),
            F.min(published_micros),
            F.max(published_micros),
        )
        group_stats = routed_messages.groupBy("partition_id", "route", day).agg(
            *aggregations
        )
        for partition, route, _, count, offset, *time_bounds in group_stats.collect():
            self.messages[route] += count
            self.spans[route].append(Span(*time_bounds))
            self.offsets[partition] = max(offset, self.offsets.get(partition, offset))


def _route_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and select the columns the three outputs need. Only dead letters keep the raw payload."""
    payload_columns = ("msg_key", "msg_value")
    return validate(messages).select(
        *(name for name in DEAD_LETTERS.names if name not in payload_columns),
        *(
            F.when(F.col("route") == DEAD, F.col(name)).alias(name)
            for name in payload_columns
        ),
        *RECORD_COLUMNS,
        "ns_database",
        "ns_collection",
        "route",
    )
