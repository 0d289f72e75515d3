import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import START, START_SECONDS, create_df
from wakeline.schemas import TOPIC_MESSAGES, require_columns
from wakeline.settings import SettingsError
from wakeline.sinks.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    to_kafka_rows,
)


def _create_messages_df(spark, value: bytes):
    return create_df(
        spark,
        "msg_key binary, msg_value binary",
        [(bytes([index]), value) for index in range(10)],
    )


def test_folder_topic_publishes_idempotently_with_increasing_offsets(spark, tmp_path):
    for batch_tag in ("first", "first", "second"):
        FolderTopic(spark, "changes", tmp_path).publish(
            _create_messages_df(spark, batch_tag.encode()), batch_tag
        )
    rows = (
        FolderTopic(spark, "changes", tmp_path).read().orderBy("msg_offset").collect()
    )
    assert [row.msg_value for row in rows] == [b"first"] * 10 + [b"second"] * 10
    assert len({(row.partition_id, row.msg_offset) for row in rows}) == 20


def test_messages_round_trip_through_kafka_rows(spark):
    timestamp = F.timestamp_seconds(F.lit(START_SECONDS))
    metadata = {
        "topic": "changes",
        "partition": 3,
        "offset": 2**40,
        "timestamp": timestamp,
    }
    kafka_df = to_kafka_rows(_create_messages_df(spark, b"\xff").limit(1)).withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    require_columns(from_kafka_rows(kafka_df), TOPIC_MESSAGES, "topic")
    assert_rows_equal(
        from_kafka_rows(kafka_df), [(2**40, 3, "changes", b"\0", b"\xff", START)]
    )


def test_kafka_topic_uses_acks_all_and_requires_brokers(spark):
    topic = KafkaTopic(spark, "changes", "broker.example:9092", messages_per_batch=1000)
    assert topic.write_options["kafka.acks"] == "all"
    assert (
        topic.read_options["subscribe"],
        topic.read_options["maxOffsetsPerTrigger"],
    ) == ("changes", "1000")
    with pytest.raises(SettingsError, match="brokers"):
        KafkaTopic(spark, "changes", "")
