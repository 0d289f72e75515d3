import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.crashes import NO_RETRIES, run_with_simulated_crashes
from tests.support.rows import START_SECONDS, append_rows, change
from wakeline.operators.positions import Position
from wakeline.queries import capture
from wakeline.retry import RetryPolicy
from wakeline.schemas import CHANGE_EVENTS
from wakeline.sinks.topics import FolderTopic
from wakeline.sources.tables import stream_parquet, stream_table
from wakeline.streaming.capture import CaptureJob


class FlakyTopic(FolderTopic):
    outages = 0

    def publish(self, messages, tag=None) -> None:
        if self.outages:
            self.outages -= 1
            raise OSError("no leader")
        super().publish(messages, tag)

    def keys(self) -> list[str]:
        return sorted(row.msg_key.decode() for row in self.read().collect())


@pytest.fixture
def topic(spark, tmp_path) -> FlakyTopic:
    return FlakyTopic(spark, "changes", tmp_path / "topic")


@pytest.fixture
def run_capture(spark, tmp_path, topic):
    """Return a helper that appends events to the source and runs a new job until they are consumed."""

    def run(*events: dict, **options) -> CaptureJob:
        if events:
            append_rows(tmp_path, "change_events", events)
        job = CaptureJob(spark, topic, tmp_path / "state", **options)
        job.run(stream_table(spark, tmp_path, "change_events"))
        return job

    return run


def test_publishes_exactly_once_across_crashes_and_restarts(
    run_capture, topic, tmp_path, monkeypatch
):
    run_capture(change(5))
    # The truncated document is synthetic test data.
    append_rows(
        tmp_path,
        "change_events",
        [change(1), change(6), change(7, full_document='{"_id":"cut')],
    )
    job = run_with_simulated_crashes(monkeypatch, lambda: run_capture(retry=NO_RETRIES))
    assert topic.keys() == ["e0001", "e0005", "e0006"]
    assert [row.full_document for row in job.quarantine.read().collect()] == [
        '{"_id":"cut'
    ]
    assert job.position == Position(START_SECONDS + 6, 1, "e0006")
    totals = job.counters.totals()
    assert (
        totals["events_captured"],
        totals["events_quarantined"],
        totals["token_saves"],
    ) == (3, 1, 2)


@pytest.fixture
def capture_to_folder(spark, tmp_path):
    """Return a helper that runs a new job on a plain FolderTopic and reports its row counts, counters and position."""

    def run() -> tuple:
        topic = FolderTopic(spark, "changes", tmp_path / "topic")
        job = CaptureJob(spark, topic, tmp_path / "state", retry=NO_RETRIES)
        job.run(stream_table(spark, tmp_path, "change_events"))
        totals = job.counters.totals()
        counts = [
            totals[name]
            for name in (
                "events_read",
                "events_captured",
                "events_quarantined",
                "token_saves",
            )
        ]
        return topic.read().count(), job.quarantine.read().count(), counts, job.position

    return run


def test_batch_is_counted_and_published_in_single_pass(
    spark, capture_to_folder, tmp_path, monkeypatch
):
    def fail_on_agg(*_) -> None:
        raise AssertionError("counted in a pass of its own")

    # The truncated document is synthetic test data.
    edge_cases = [
        change(999, full_document="{"),
        change(1, raw_id=None, cluster_time=None, full_document=None),
        change(1),
    ]
    append_rows(
        tmp_path, "change_events", [*map(change, range(500, 0, -1)), *edge_cases]
    )
    monkeypatch.setattr(type(spark.range(0)), "agg", fail_on_agg)
    assert capture_to_folder() == (
        502,
        1,
        [503, 502, 1, 1],
        Position(START_SECONDS + 500, 1, "e0500"),
    )


def test_batch_published_before_crash_is_still_counted(
    capture_to_folder, tmp_path, monkeypatch
):
    # The truncated document is synthetic test data.
    append_rows(tmp_path, "change_events", [change(1), change(2, full_document="{")])
    result = run_with_simulated_crashes(monkeypatch, capture_to_folder)
    assert result == (1, 1, [2, 1, 1, 1], Position(START_SECONDS + 1, 1, "e0001"))


def test_batch_without_decodable_events_publishes_nothing_and_saves_no_position(
    capture_to_folder, tmp_path
):
    append_rows(tmp_path, "change_events", [])
    assert capture_to_folder() == (0, 0, [0, 0, 0, 0], None)
    # The truncated document is synthetic test data.
    append_rows(tmp_path, "change_events", [change(1, full_document="{")] * 2)
    assert capture_to_folder() == (0, 2, [2, 0, 2, 0], None)


def test_position_is_saved_only_after_successful_publish(
    spark, run_capture, topic, tmp_path
):
    topic.outages, retry_delays = 7, []
    with pytest.raises(StreamingQueryException, match="no leader"):
        run_capture(change(1), retry=RetryPolicy(sleep=retry_delays.append))
    assert retry_delays == [1, 2, 4, 8]
    assert CaptureJob(spark, topic, tmp_path / "state").position is None

    job = run_capture(retry=RetryPolicy(sleep=retry_delays.append))
    assert (topic.keys(), job.position.event_id) == (["e0001"], "e0001")
    assert job.counters.totals()["publish_errors"] == 1


def test_resumes_after_saved_position_without_checkpoint(
    spark, run_capture, topic, tmp_path
):
    run_capture(change(1))
    shutil.copytree(
        tmp_path / "state",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    append_rows(tmp_path, "change_events", [change(2)])
    CaptureJob(spark, topic, tmp_path / "restored").run(
        stream_table(spark, tmp_path, "change_events")
    )
    assert topic.keys() == ["e0001", "e0002"]


def test_never_saves_position_past_unread_event(spark, topic, tmp_path, monkeypatch):
    for number in (9, 1):
        append_rows(tmp_path, "change_events", [change(number)])
    changes_df = stream_parquet(
        spark, f"{tmp_path}/change_events.parquet", CHANGE_EVENTS, files_per_batch=1
    )

    def publish_and_fail_next_call(messages, tag) -> None:
        FlakyTopic.publish(topic, messages, tag)
        topic.outages = 1

    first_job = CaptureJob(spark, topic, tmp_path / "first", retry=NO_RETRIES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no leader"
    ):
        patch.setattr(topic, "publish", publish_and_fail_next_call)
        first_job.run(changes_df)
    second_job = CaptureJob(spark, topic, tmp_path / "successor")
    second_job.take_over(first_job.position)
    second_job.run(changes_df)
    assert (set(topic.keys()), second_job.position.event_id) == (
        {"e0001", "e0009"},
        "e0009",
    )


def test_from_now_skips_only_initial_backlog(run_capture, topic):
    run_capture(change(1), from_now=True)
    run_capture(change(2), from_now=True)
    assert topic.keys() == ["e0002"]


def test_key_by_player_uses_player_id_with_event_id_fallback(run_capture, topic):
    run_capture(
        change(1, "zoë"),
        change(2, "zoë"),
        change(3, document_key=None),
        key_by_player=True,
    )
    assert topic.keys() == ["e0003", "zoë", "zoë"]


def test_resumes_strictly_after_last_saved_token(spark, awkward_dir):
    saved_position = (START_SECONDS + 90, 1, "e0090")
    events = (
        capture.change_envelopes(spark, awkward_dir).select(*Position._fields).collect()
    )
    published_df = capture.capture_resume_after_token(spark, awkward_dir).select(
        "cluster_t", "cluster_i", "msg_key"
    )
    assert (
        sorted(published_df.collect())
        == sorted(position for position in events if position > saved_position)
        != []
    )
