"""Topics that connect the capture and apply jobs, backed by a Parquet directory or Kafka."""

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.schemas import TOPIC_MESSAGES
from wakeline.settings import require_settings
from wakeline.sinks.files import Folder, CommitLog
from wakeline.sources.tables import stream_parquet

# `monotonically_increasing_id` uses its lower 33 bits for the row number within a partition.
_OFFSETS_PER_BATCH = 2**33


class Topic(Protocol):
    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        """Publish `msg_key` and `msg_value`, blocking until the write is acknowledged."""

    def stream(self) -> DataFrame:
        """Stream all retained and future messages with the `TOPIC_MESSAGES` schema."""


class FolderTopic:
    """A topic stored as plain Parquet in a shared directory. Tagged batches are published exactly once.

    Batches are staged in a hidden directory and then renamed, so consumers never see a partial batch. Each
    write task maps to a topic partition. Offsets increase within a partition, with gaps between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        topic_dir: str,
        files_per_batch: int | None = None,
    ):
        require_settings(topic=topic, topic_dir=topic_dir)
        self._spark = spark
        self._name = topic
        self._files_per_batch = files_per_batch
        self._folder = Folder(spark, topic_dir)
        self._batches = CommitLog(spark, self._folder / "_batches")

    def has_published(self, tag: str) -> bool:
        return self._folder.exists(self._batch_name(tag))

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        batch_name = self._batch_name(tag or uuid.uuid4().hex)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        if self._folder.exists(batch_name):
            return
        reservation = self._batches.update(
            lambda entry: {
                "end_offset": entry.get("end_offset", 0) + _OFFSETS_PER_BATCH
            }
        )
        row_index = F.monotonically_increasing_id() % _OFFSETS_PER_BATCH
        metadata_columns = {
            "topic": F.lit(self._name),
            "partition_id": F.spark_partition_id().cast("bigint"),
            "msg_offset": row_index + (reservation["end_offset"] - _OFFSETS_PER_BATCH),
            "published_at": clock.literal(clock.utc_now()),
        }
        messages.withColumns(metadata_columns).select(
            *TOPIC_MESSAGES.names
        ).write.parquet(self._folder / staging_name)
        self._folder.publish(staging_name, batch_name)

    def read(self) -> DataFrame:
        self._folder.create()
        return self._spark.read.schema(TOPIC_MESSAGES).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        self._folder.create()
        path = self._folder.path
        return stream_parquet(
            self._spark,
            path,
            TOPIC_MESSAGES,
            self._files_per_batch,
            recursiveFileLookup="true",
        )

    @staticmethod
    def _batch_name(tag: str) -> str:
        return f"batch=b{tag}"


class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector.

    Delivery is at-least-once; the idempotent upsert downstream handles duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        brokers: str,
        messages_per_batch: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        require_settings(topic=topic, brokers=brokers)
        self._spark = spark
        connection_options = {"kafka.bootstrap.servers": brokers, **(options or {})}
        self.write_options = {"topic": topic, "kafka.acks": "all", **connection_options}
        self.read_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            # Split the offset range of a hot partition across multiple tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **(
                {"maxOffsetsPerTrigger": str(messages_per_batch)}
                if messages_per_batch
                else {}
            ),
            **connection_options,
        }

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        to_kafka_rows(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def stream(self) -> DataFrame:
        return from_kafka_rows(
            self._spark.readStream.format("kafka").options(**self.read_options).load()
        )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("partition_id"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        clock.from_micros(F.unix_micros("timestamp")).alias("published_at"),
    )
