import shutil
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.crashes import NO_RETRIES, run_with_simulated_crashes
from tests.support.rows import (
    append_rows,
    change,
    make_envelope,
    create_df,
    message,
    player,
)
from wakeline.operators import dead_letters
from wakeline.queries import duckdb_sql
from wakeline.retry import RetryPolicy
from wakeline.schemas import OFFSET_COMMITS, SOURCE_PLAYERS, TOPIC_MESSAGES
from wakeline.settings import SettingsError
from wakeline.sinks.players import PlayersTable
from wakeline.sources.tables import read_table, stream_parquet, stream_table
from wakeline.streaming.apply import ApplyJob
from wakeline.streaming.counters import Counters, get_write_latency_increments
from wakeline.streaming.replicate import ReplicationPipeline, EventReconciliationError
from wakeline.streaming.runner import ContinuousRunPolicy, RunOutcome, RunPolicy

SQL_STATEMENTS = duckdb_sql.load_statements()


class FlakyTarget(PlayersTable):
    outages = 0

    def upsert(self, records, tag=None) -> None:
        if self.outages:
            self.outages -= 1
            raise OSError("connection lost")
        super().upsert(records, tag)


@pytest.fixture
def target(spark, tmp_path) -> FlakyTarget:
    return FlakyTarget(spark, tmp_path / "players")


@pytest.fixture
def run_apply(spark, tmp_path, target):
    """Return a helper that appends messages to the topic and runs a new job until they are consumed."""

    def run(*messages: dict, **options) -> ApplyJob:
        if messages:
            append_rows(tmp_path, "topic_messages", messages)
        job = ApplyJob(spark, target, tmp_path / "state", **options)
        job.run(stream_table(spark, tmp_path, "topic_messages"))
        return job

    return run


def test_results_are_unaffected_by_batch_boundaries_crashes_and_restarts(
    spark, run_apply, target, tmp_path, awkward, awkward_dir, monkeypatch
):
    messages = awkward["topic_messages"]
    target.create(read_table(spark, awkward_dir, "players"))
    run_apply(*messages[::2])
    append_rows(tmp_path, "topic_messages", messages[1::2])
    job = run_with_simulated_crashes(monkeypatch, lambda: run_apply(retry=NO_RETRIES))

    assert_matches_sql(
        target.read(), SQL_STATEMENTS["apply_topic_to_players"], awkward_dir
    )
    assert_matches_sql(
        job.control_events.read().drop("published_at"),
        SQL_STATEMENTS["control_events"],
        awkward_dir,
    )
    topic_df = read_table(spark, awkward_dir, "topic_messages")
    assert_rows_equal(
        job.dead_letters.read(),
        dead_letters.dead_letters(topic_df).distinct().collect(),
    )
    max_offsets = topic_df.groupBy("partition_id").max("msg_offset").collect()
    assert_rows_equal(
        job.commits.read().select("partition_id", "msg_offset"), max_offsets
    )
    totals = job.counters.totals()
    assert totals["messages_consumed"] + totals["control_events"] + totals[
        "dead_letters"
    ] == len(messages)
    assert totals["batch_writes"] == 2


def test_failed_batch_is_neither_committed_nor_dropped(
    spark, run_apply, target, tmp_path
):
    target.outages, retry = 6, RetryPolicy(sleep=lambda seconds: None)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_apply(message(0, make_envelope()), retry=retry)
    assert not ApplyJob(spark, target, tmp_path / "state").commits.exists()

    totals = run_apply(retry=retry).counters.totals()
    assert (totals["write_errors"], totals["batch_writes"], target.read().count()) == (
        6,
        1,
        1,
    )


def test_group_takeover_commits_past_skipped_messages_without_writing(
    spark, run_apply, target, tmp_path
):
    commits = [
        message(1, None, consumer_group="apply"),
        message(9, None, consumer_group="archive"),
    ]
    ApplyJob(spark, target, tmp_path / "state").take_over(
        create_df(spark, OFFSET_COMMITS, commits)
    )
    job = run_apply(
        message(1, make_envelope()),
        message(2, make_envelope(operation_type="drop")),
        message(3, "not JSON"),
    )
    assert_rows_equal(
        job.commits.read().select("consumer_group", "msg_offset"), [("apply", 3)]
    )
    assert (target.table.version, job.counters.totals()["batch_writes"]) == (1, 0)
    assert run_apply().commits.version == 2


def test_resumes_from_committed_offsets_without_checkpoint(
    spark, run_apply, target, tmp_path
):
    run_apply(message(1, make_envelope(1, "a")))
    shutil.copytree(
        tmp_path / "state",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    append_rows(tmp_path, "topic_messages", [message(2, make_envelope(2, "b"))])
    job = ApplyJob(spark, target, tmp_path / "restored")
    job.run(stream_table(spark, tmp_path, "topic_messages"))
    assert job.counters.totals()["messages_consumed"] == target.read().count() == 2


@pytest.mark.parametrize(
    ("offsets", "in_order", "committed"), [((9, 1), False, []), ((1, 9), True, [(1,)])]
)
def test_never_commits_past_unread_message(
    spark, target, tmp_path, monkeypatch, offsets, in_order, committed
):
    for offset in offsets:
        append_rows(
            tmp_path,
            "topic_messages",
            [message(offset, make_envelope(offset, f"p{offset}"))],
        )
    topic_df = stream_parquet(
        spark, f"{tmp_path}/topic_messages.parquet", TOPIC_MESSAGES, files_per_batch=1
    )
    options = {
        "retry": NO_RETRIES,
        "commits_dir": tmp_path / "commits",
        "in_order": in_order,
    }
    first_job, second_job = (
        ApplyJob(spark, target, tmp_path / name, **options)
        for name in ("first", "successor")
    )
    first_job.take_over(create_df(spark, OFFSET_COMMITS, []))

    def upsert_and_fail_next_call(records, tag) -> None:
        FlakyTarget.upsert(target, records, tag)
        target.outages = 1

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(target, "upsert", upsert_and_fail_next_call)
        first_job.run(topic_df)
    assert_rows_equal(first_job.commits.read().select("msg_offset"), committed)
    assert second_job.run(topic_df) == RunOutcome.DRAINED
    assert_rows_equal(target.read().select("id"), [("p1",), ("p9",)])
    assert_rows_equal(second_job.commits.read().select("msg_offset"), [(9,)])


@pytest.mark.parametrize("in_order", [False, True])
def test_stop_during_retry_backoff_commits_no_offsets(
    spark, target, tmp_path, in_order
):
    append_rows(tmp_path, "topic_messages", [message(0, make_envelope())])
    target.outages, policy = 99, ContinuousRunPolicy(timedelta(milliseconds=100))
    retry = RetryPolicy(sleep=lambda seconds: policy.stop.set())
    job = ApplyJob(spark, target, tmp_path / "state", retry=retry, in_order=in_order)
    assert (
        job.run(stream_table(spark, tmp_path, "topic_messages"), policy)
        == RunOutcome.INTERRUPTED
    )
    assert (target.outages, job.commits.exists()) == (98, False)


def test_write_resuming_after_deadline_has_no_effect(
    spark, target, tmp_path, monkeypatch
):
    append_rows(tmp_path, "topic_messages", [message(0, make_envelope())])
    policy = RunPolicy(deadline=timedelta(milliseconds=200))
    unblocked = threading.Event()
    finished = threading.Event()

    def blocking_upsert(records, tag) -> None:
        policy.stop.set()
        unblocked.wait()
        try:
            # Run outside the stopped query's job group so that Spark does not cancel the write.
            spark.sparkContext.setJobGroup("straggler", "a write that woke up")
            PlayersTable.upsert(target, records, tag)
        finally:
            finished.set()

    monkeypatch.setattr(target, "upsert", blocking_upsert)
    job = ApplyJob(spark, target, tmp_path / "state")
    assert (
        job.run(stream_table(spark, tmp_path, "topic_messages"), policy)
        == RunOutcome.DEADLINE_EXCEEDED
    )
    unblocked.set()
    assert finished.wait(60)
    assert target.read().isEmpty() and not job.commits.exists()


def test_job_rejects_missing_settings(spark):
    with pytest.raises(SettingsError, match="target, state_dir, group"):
        ApplyJob(spark, None, "", group="")


def test_restarted_replication_preserves_rows_and_reconciles_event_counts(
    spark, target, tmp_path
):
    rejected = [
        change(3, operation_type="drop"),
        change(4, full_document="{"),
        change(5, full_document='{"level":""}'),
    ]
    for exported_id, events in (
        ("a", [change(1, "a"), *rejected]),
        ("ignored", [change(2, "b")]),
    ):
        append_rows(tmp_path, "change_events", events)
        pipeline = ReplicationPipeline(spark, target, tmp_path / "state")
        pipeline.load_export(
            create_df(
                spark, SOURCE_PLAYERS, [player(exported_id), player("idle", score=None)]
            )
        )
        totals = pipeline.run(stream_table(spark, tmp_path, "change_events"))
    assert_rows_equal(
        target.read().select("id", "score"), [("a", 1), ("b", 2), ("idle", 0)]
    )
    assert [
        totals[name] for name in ("events_read", "events_quarantined", "dead_letters")
    ] == [5, 1, 1]

    pipeline.capture.counters.add(events_read=1)
    with pytest.raises(EventReconciliationError):
        pipeline.check_accounts()


def test_continuous_replication_applies_new_changes_and_drains_topic_on_stop(
    spark, target, tmp_path
):
    append_rows(tmp_path, "change_events", [])
    pipeline = ReplicationPipeline(spark, target, tmp_path / "state")
    policy = ContinuousRunPolicy(timedelta(milliseconds=100))
    counters = Counters(spark, tmp_path / "state/capture/counters")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            pipeline.run, stream_table(spark, tmp_path, "change_events"), policy
        )
        deadline = time.monotonic() + 120
        for number in (1, 2):
            append_rows(tmp_path, "change_events", [change(number, f"p{number}")])
            while (
                counters.totals()["events_captured"] < number
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        policy.stop.set()
    assert future.result()["messages_consumed"] == 2
    assert_rows_equal(target.read().select("id"), [("p1",), ("p2",)])
    assert not spark.streams.active


def test_counters_and_latency_histogram_are_exposed_in_prometheus_format(
    spark, tmp_path
):
    for tag, seconds in (("first", 0.25), ("second", 11.0), ("second", 11.0)):
        Counters(spark, tmp_path).add(
            tag, messages_consumed=3, **get_write_latency_increments(seconds)
        )
    assert {
        "# TYPE apply_messages_consumed_total counter",
        "apply_messages_consumed_total 6",
        "apply_write_errors_total 0",
        'apply_upsert_latency_seconds_bucket{le="0.1"} 0',
        'apply_upsert_latency_seconds_bucket{le="0.25"} 1',
        'apply_upsert_latency_seconds_bucket{le="+Inf"} 2',
        "apply_upsert_latency_seconds_sum 11.25",
        "apply_upsert_latency_seconds_count 2",
    } <= set(Counters(spark, tmp_path).exposition().splitlines())
