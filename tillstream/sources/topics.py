"""A common publish/subscribe interface for topics backed by Kafka or a shared directory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tillstream.schemas import MESSAGE
from tillstream.sources.catalog import stream_files
from tillstream.sources.tables import AppendOnlyTable

KAFKA_SCHEME = "kafka://"

# Spark source options, such as maxFilesPerTrigger, maxOffsetsPerTrigger or startingOffsets.
SourceOptions = Mapping[str, str] | None


class Topics(Protocol):
    """Publish/subscribe interface for named streams that use the message schema."""

    def publish(self, messages: DataFrame, write_id: str) -> None:
        """Publish each message to the topic in its ``topic`` column."""

    def subscribe(self, topic: str, **options: str) -> DataFrame:
        """Read a topic as a stream, passing ``options`` to the Spark source."""


class FolderTopics:
    """Topics stored as Parquet subdirectories. Retried writes do not publish duplicates."""

    def __init__(
        self, spark: SparkSession, path: str, folder_per_partition: bool = False
    ) -> None:
        partition_by = ["topic", "msg_partition"] if folder_per_partition else ["topic"]
        self._table = AppendOnlyTable(
            spark, path, MESSAGE, partition_by, spread_by=["msg_partition"]
        )

    def publish(self, messages: DataFrame, write_id: str) -> None:
        """Append the messages, preserving their partition, offset and arrival time."""
        self._table.append(messages, write_id)

    def subscribe(self, topic: str, **options: str) -> DataFrame:
        """Read a topic as a stream, starting from the earliest message."""
        return self._table.stream(topic, **options)

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to ``topics``, or to every topic if none are given."""
        return self._table.read(topics or None)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str

    def publish(self, messages: DataFrame, write_id: str) -> None:
        """Publish with at-least-once delivery, since Kafka cannot deduplicate on ``write_id``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        to_kafka_records(messages).write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def subscribe(self, topic: str, **options: str) -> DataFrame:
        """Stream a topic. New consumers start at the latest offset unless set in ``options``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            **options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Open Kafka topics for ``kafka://host:port[,host:port]``, or file-backed topics for a path."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderTopics(spark, location)


def is_topic_source(source: str) -> bool:
    """Return whether ``source`` is ``<topics location>#<topic>`` rather than a Parquet path."""
    return "#" in source


def open_messages(
    spark: SparkSession, source: str, options: SourceOptions = None
) -> DataFrame:
    """Stream messages from ``<topics location>#<topic>`` or from a Parquet path."""
    location, _, topic = source.partition("#")
    if topic:
        return open_topics(spark, location).subscribe(topic, **(options or {}))
    return stream_files(spark, source, MESSAGE, **(options or {}))


def open_rows(
    spark: SparkSession,
    source: str,
    schema: StructType,
    decode: Callable[[DataFrame], DataFrame],
    options: SourceOptions = None,
) -> DataFrame:
    """Stream typed rows from a topic using ``decode``, or from Parquet files using ``schema``."""
    if is_topic_source(source):
        return decode(open_messages(spark, source, options))
    return stream_files(spark, source, schema, **(options or {}))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("arrived_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink, whose producer partitions by key."""
    return messages.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def partition_for(key: Column, message_id: Column, num_partitions: int) -> Column:
    """Assign a deterministic partition by hashing the key, or the message ID if the key is null."""
    hash_value = when(key.isNull(), xxhash64(message_id)).otherwise(xxhash64(key))
    return pmod(hash_value, lit(num_partitions)).cast("int")
