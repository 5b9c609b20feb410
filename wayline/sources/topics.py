"""Topics connecting producers and consumers, backed by Kafka or by a folder with the same message schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline import schemas
from wayline.sources.folders import BatchFolder

ORIGIN_COLUMN = "origin"
_TOPIC_SCHEMA = f"{schemas.MESSAGES_SCHEMA}, {ORIGIN_COLUMN} string"
_KAFKA_SCHEME = "kafka://"

# Maximum records per micro-batch when processing a backlog, unless overridden in the options.
MAX_RECORDS_PER_TRIGGER = 10_000_000


class Topic(Protocol):
    """A message topic whose reads return `schemas.MESSAGES_SCHEMA` plus an `origin` column.

    `origin` is a string that identifies a message's source data and is stable across replays.
    Outgoing messages must have `msg_key`, `msg_value`, `msg_time` and `origin`.
    """

    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...

    def send(self, messages: DataFrame) -> None: ...


def sort_by_origin(messages: DataFrame, origin_schema: str) -> DataFrame:
    """Sort `messages` within each partition by `origin`, parsed as JSON with `origin_schema`."""
    return messages.sortWithinPartitions(F.from_json(ORIGIN_COLUMN, origin_schema))


def send_new_messages(topic: Topic, messages: DataFrame, origin_schema: str) -> None:
    """Send the `messages` not already on the topic, sorted within partitions by `origin` (parsed with `origin_schema`).

    This scans the entire topic, so use it only when there is no other record of what has been sent.
    """
    unsent_df = messages.join(
        topic.read().select(ORIGIN_COLUMN), ORIGIN_COLUMN, "left_anti"
    )
    topic.send(sort_by_origin(unsent_df, origin_schema))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: writes cannot be rolled back, so retrying a partially completed task
    produces duplicates. `origin` is sent as a record header so that consumers can deduplicate.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_TRIGGER),
            **self.read_options(),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    origin_header = F.get(
        F.filter("headers", lambda header: header["key"] == ORIGIN_COLUMN), 0
    )
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        origin_header["value"].cast("string").alias(ORIGIN_COLUMN),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink's columns. The record timestamp is set at send time."""
    header = F.struct(
        F.lit(ORIGIN_COLUMN).alias("key"),
        F.col(ORIGIN_COLUMN).cast("binary").alias("value"),
    )
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


class FolderTopic:
    """A topic backed by atomically committed Parquet batches."""

    # Offset bits reserved for the row index within a task and batch, matching `monotonically_increasing_id`.
    _OFFSET_BITS = 33

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.folder = BatchFolder(spark, path, _TOPIC_SCHEMA)
        self.stream_options = options or {}
        self._sent = self.folder.numbering()

    def read(self) -> DataFrame:
        return self.folder.read()

    def stream(self) -> DataFrame:
        return self.folder.stream(**self.stream_options)

    def send(self, messages: DataFrame) -> None:
        """Append a batch with one topic partition per task and offsets higher than those of earlier batches."""
        number = self._sent.newest() + 1
        row_index = F.monotonically_increasing_id() % 2**self._OFFSET_BITS
        records = messages.select(
            "msg_key",
            "msg_value",
            F.spark_partition_id().alias("msg_partition"),
            (row_index + (number << self._OFFSET_BITS)).alias("msg_offset"),
            "msg_time",
            ORIGIN_COLUMN,
        )
        self.folder.write(records, number)


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at `kafka://<servers>/<name>` or a folder path, with the given source `options`."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, options)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}<servers>/<topic>, not {address!r}.")
    return KafkaTopic(spark, servers, name, options or {})
