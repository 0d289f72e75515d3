"""Edge-case tests for audits and reports, using hand-written rows. The altered messages are synthetic."""

from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    START_SECONDS,
    at,
    change,
    make_document,
    make_envelope,
    create_df,
    message,
    record,
    sample,
)
from wakeline.jobs import topic_upkeep
from wakeline.operators import capture_audit, history, log_metrics, messages, offsets
from wakeline.operators.positions import Position
from wakeline.operators.scrapes import Scrapes
from wakeline.schemas import (
    BATCH_WRITES,
    CHANGE_EVENTS,
    METRIC_SAMPLES,
    STAGED_RECORDS,
    TOPIC_MESSAGES,
)
from wakeline.sinks.topics import FolderTopic
from wakeline.sinks.versioned import VersionedTable

COMMITS_SCHEMA = "consumer_group string, partition_id long, committed_at timestamp_ntz, msg_offset long"
TYPE_MISMATCH_DOCUMENT = '{"_id":"p","level":"high"}'


def test_detects_altered_messages_regardless_of_key_or_route(spark):
    changes = [
        change(1),
        change(2),
        change(3, full_document=TYPE_MISMATCH_DOCUMENT),
        change(4),
        change(5),
        change(6),
    ]
    message_rows = [
        message(1, make_envelope(1, full_document=make_document(score=99))),
        message(
            2,
            make_envelope(2, full_document=make_document(score=2, level=6)),
            msg_key=None,
        ),
        message(3, make_envelope(3)),
        message(4, "{cut off", msg_key=b"e0004"),
        message(5, make_envelope(5, id="unknown"), msg_key=b"e0005"),
        message(6, make_envelope(6), msg_key=b"e0001"),
    ]
    altered_df = capture_audit.find_altered_messages(
        create_df(spark, CHANGE_EVENTS, changes),
        create_df(spark, TOPIC_MESSAGES, message_rows),
    )
    mismatched_columns = ["score", "level", "route", "route", "event_id"]
    assert_rows_equal(
        altered_df,
        [
            (0, offset, f"e000{offset}", columns)
            for offset, columns in enumerate(mismatched_columns, 1)
        ],
    )


def test_republishes_only_valid_events_without_valid_retained_message(spark, tmp_path):
    changes_df = create_df(
        spark,
        CHANGE_EVENTS,
        [*map(change, (1, 2, 4, 5)), change(3, full_document=TYPE_MISMATCH_DOCUMENT)],
    )
    retained_df = create_df(
        spark,
        TOPIC_MESSAGES,
        [message(1, make_envelope(1), msg_key=None), message(2, "{", msg_key=b"e0002")],
    )
    topic = FolderTopic(spark, "again", tmp_path / "topic")
    checkpoint = Position(START_SECONDS + 4, 1, "e0004")
    topic_upkeep.republish(
        changes_df, retained_df, checkpoint, topic, tmp_path / "rejects"
    )
    assert_rows_equal(
        messages.validate(topic.read()).select("event_id", "route"),
        [("e0002", "valid"), ("e0004", "valid")],
    )
    assert_rows_equal(
        VersionedTable(spark, tmp_path / "rejects").read().drop("msg_value"),
        [(b"e0003", "bad_document")],
    )


def test_consumer_lag_counts_only_messages_after_latest_committed_offset(spark):
    message_rows = [
        message(1, "a"),
        message(2, "bb"),
        message(2, "bb"),
        message(1024, None, published_at=at(0)),
    ]
    commits = [
        ("rewound", 0, at(0), 1024),
        ("rewound", 0, at(1), 1),
        ("tied", 0, at(0), 1),
        ("tied", 0, at(0), 2),
    ]
    commits += [
        ("in a gap", 0, at(0), 1023),
        ("ahead", 0, at(0), 5000),
        ("elsewhere", 7, at(0), 1),
    ]
    assert_rows_equal(
        offsets.compute_backlog(
            create_df(spark, TOPIC_MESSAGES, message_rows),
            create_df(spark, COMMITS_SCHEMA, commits),
        ),
        [
            ("rewound", 0, 1, 1024, 2, 2, at(0)),
            ("tied", 0, 2, 1024, 1, 0, at(0)),
            ("in a gap", 0, 1023, 1024, 1, 0, at(0)),
            ("ahead", 0, 5000, 1024, 0, 0, None),
            ("elsewhere", 0, None, 1024, 3, 3, at(0)),
        ],
    )


def test_watermark_is_held_back_by_write_ending_exactly_on_tick(spark):
    records_df = create_df(
        spark, STAGED_RECORDS, [record(10), record(20), record(60), record(130)]
    )
    batches = [
        (10, 0, at(119), 10**6, None),
        (60, 0, at(61), None, None),
        (130, 0, at(5), 0, None),
    ]
    assert_rows_equal(
        log_metrics.compute_replication_watermarks(
            records_df, create_df(spark, BATCH_WRITES, batches)
        ),
        [
            (at(60), at(10), 1, 1, 1),
            (at(120), at(10), 1, 2, 1),
            (at(180), at(180), 0, 3, 1),
        ],
    )


def test_version_history_breaks_ties_by_ordinal_and_skips_unchanged_records(spark):
    shared_fields = {"cdc_timestamp": at(0), "username": "ann"}
    records = [
        record(1, ordinal=2, **shared_fields),
        record(2, ordinal=1, **shared_fields),
        record(3, username="ann", score=1),
    ]
    versions_df = history.build_version_history(
        create_df(spark, STAGED_RECORDS, [*records, record(4)])
    )
    expected = [(1, 2, at(0), at(0)), (2, 1, at(0), at(4)), (3, 4, at(4), None)]
    assert_rows_equal(
        versions_df.select("version_no", "score", "valid_from", "valid_to"), expected
    )


def test_rate_window_excludes_start_and_includes_end(spark):
    samples = [
        sample(second, "capture_events_total", total)
        for second, total in ((0, 7), (55, 18), (115, 3))
    ]
    rates_df = Scrapes(create_df(spark, METRIC_SAMPLES, samples)).counter_rates()
    assert_rows_equal(
        rates_df.select("tick", "samples", "increase", "rate"), [(at(55), 2, 11.0, 0.2)]
    )
