"""The capture job, which reads change events and publishes them as envelope messages."""

import threading
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.operators.envelopes import to_envelopes, to_messages
from wakeline.operators.positions import Position
from wakeline.plans.evaluation import cached, use_all_cores
from wakeline.retry import RetryPolicy
from wakeline.schemas import CHANGE_EVENTS, require_columns
from wakeline.settings import require_settings
from wakeline.sinks.files import CommitLog
from wakeline.sinks.folded import AppendOnlyTable
from wakeline.sinks.topics import FolderTopic, Topic
from wakeline.streaming.counters import Counters
from wakeline.streaming.runner import (
    RunOutcome,
    RunPolicy,
    get_or_init_start_position,
    run_batches,
)


class CaptureJob:
    """Publishes each decodable event once and quarantines the rest.

    `state_dir` holds the checkpoint, saved positions, counters and quarantine table. On restart, the job resumes
    from the checkpoint, or after the saved position if the checkpoint is missing. If neither exists, it starts
    at the beginning of its input, or skips the existing backlog if `from_now` is set.

    The position is saved only after the whole backlog is published, because a later file may contain earlier
    events. Set `in_order` for an ordered source, such as a live change stream, to save it after every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        state_dir: str,
        from_now: bool = False,
        key_by_player: bool = False,
        retry: RetryPolicy = RetryPolicy(),
        in_order: bool = False,
    ):
        require_settings(topic=topic, state_dir=state_dir)
        self._spark = spark
        self._topic = topic
        self._retry = retry
        self._from_now = from_now
        self._key_by_player = key_by_player
        self._in_order = in_order
        self._checkpoint = f"{state_dir}/checkpoint"
        self._published = CommitLog(spark, f"{self._checkpoint}/published")
        self._saves = CommitLog(spark, f"{state_dir}/positions")
        self.quarantine = AppendOnlyTable(
            spark, f"{state_dir}/quarantine", CHANGE_EVENTS
        )
        self.counters = Counters(spark, f"{state_dir}/counters")

    @property
    def position(self) -> Position | None:
        """The position up to which all events have been published."""
        saved = self._saves.current()
        return Position(**saved["position"]) if saved else None

    def take_over(self, position: Position | None) -> None:
        """Initialize the position from a previous job, unless this job has already saved its own."""
        if position and not self.position:
            self._save(position, tag=None)

    def run(
        self, changes: DataFrame, run_policy: RunPolicy | None = None
    ) -> RunOutcome:
        require_columns(changes, CHANGE_EVENTS, "change stream")
        run_policy = run_policy or RunPolicy()
        save_position = partial(self._save_published, run_policy.stop)
        start = get_or_init_start_position(
            self._spark, self._checkpoint, lambda: self._decide_start(changes)
        )
        resume_after = Position(*start["after"]) if start["after"] else None

        def process_batch(batch: DataFrame, tag: str) -> None:
            events = to_envelopes(use_all_cores(batch, read_once=True))
            with cached(
                events.filter(resume_after.precedes_row()) if resume_after else events
            ) as pending_events:
                self._capture(pending_events, tag, run_policy.stop)
            if self._in_order:
                save_position()

        return run_batches(
            changes,
            process_batch,
            self._checkpoint,
            run_policy,
            None if self._in_order else save_position,
        )

    def _decide_start(self, changes: DataFrame) -> dict:
        if self._from_now and not self.position:
            run_batches(changes, lambda batch, tag: None, self._checkpoint)
        return {"after": self.position}

    def _capture(
        self, events: DataFrame, tag: str, stop_event: threading.Event
    ) -> None:
        last_published = self._published.current()
        needs_publish = last_published.get("tag") != tag
        observed_stats = (
            self._publish(events, tag, stop_event) if needs_publish else None
        )
        read_count, captured_count, max_position = (
            observed_stats or events.agg(*_build_stats_aggregates()).first()
        )
        if not read_count:
            return
        if captured_count < read_count:
            self._retry.run(
                partial(self.quarantine.add, events.filter("NOT decodable"), tag),
                stop_event,
            )
        if needs_publish and captured_count:
            self._published.add(
                {
                    "tag": tag,
                    "furthest": max(
                        list(max_position), last_published.get("furthest", [])
                    ),
                }
            )
        self.counters.add(
            tag,
            events_read=read_count,
            events_captured=captured_count,
            events_quarantined=read_count - captured_count,
            token_saves=min(captured_count, 1),
        )

    def _publish(
        self, events: DataFrame, tag: str, stop_event: threading.Event
    ) -> tuple | None:
        """Publish the decodable events.

        Returns the `_build_stats_aggregates` values for all events if they were observed in the same pass, else None.
        """

        def attempt_publish() -> tuple | None:
            # Only a file write is guaranteed to complete an observation, and a replayed batch is not rewritten.
            is_observable = isinstance(
                self._topic, FolderTopic
            ) and not self._topic.has_published(tag)
            observation = Observation()
            observed_events = (
                events.observe(observation, *_build_stats_aggregates())
                if is_observable
                else events
            )
            self._topic.publish(
                to_messages(observed_events.filter("decodable"), self._key_by_player),
                tag,
            )
            return tuple(observation.get.values()) if is_observable else None

        try:
            return self._retry.run(attempt_publish, stop_event)
        except Exception:
            self.counters.add(publish_errors=1)
            raise

    def _save_published(self, stop_event: threading.Event) -> None:
        last_published = self._published.current()
        if last_published and last_published["tag"] != self._saves.current().get("tag"):
            self._retry.run(
                partial(
                    self._save,
                    Position(*last_published["furthest"]),
                    last_published["tag"],
                ),
                stop_event,
            )

    def _save(self, position: Position, tag: str | None) -> None:
        max_position = max(position, self.position or position)
        self._saves.add(
            {
                "position": max_position._asdict(),
                "saved_at": clock.utc_now().isoformat(),
                "tag": tag,
            }
        )


def _build_stats_aggregates() -> list[Column]:
    decodable = F.col("decodable")
    max_position = F.max(F.when(decodable, Position.of_row()))
    return [
        F.count("*").alias("read"),
        F.count_if(decodable).alias("captured"),
        max_position.alias("newest"),
    ]
