"""Durable message channels between producers and consumers, backed by a Parquet folder or a Kafka topic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankweave import storage
from bankweave.sources.tables import QUEUE_SCHEMA, TOPIC_SCHEMA
from bankweave.streaming.consumers import run_stream

FILES_PER_BATCH = 1_000
MESSAGES_PER_BATCH = 1_000_000

# By default, the file source ignores new files whose modification time is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


class MessageFormat(NamedTuple):
    """A message schema, the name of its body column, and the SQL expressions that map a Kafka record to it."""

    schema: str
    body: str
    from_kafka: tuple[str, ...]


QUEUE = MessageFormat(
    QUEUE_SCHEMA,
    "message_body",
    (
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "timestamp AS sent_at",
        "make_valid_utf8(string(value)) AS message_body",
    ),
)
TOPIC = MessageFormat(
    TOPIC_SCHEMA,
    "payload",
    (
        "bigint(partition) AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS produced_at",
        "value AS payload",
    ),
)


@dataclass(frozen=True)
class FolderChannel:
    """A channel backed by an append-only Parquet folder. Each message is stored with its source file name."""

    path: str
    kind: MessageFormat
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream that starts at the earliest message, or resumes from the query's checkpoint."""
        reader = spark.readStream.schema(self.kind.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def sent(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far, with their source ``file_name``."""
        return spark.read.schema(f"{self.kind.schema}, file_name string").parquet(
            self.path
        )

    def publish(self, messages: DataFrame) -> None:
        # Readers of a streaming file sink only see the files in its metadata log, so they would miss a batch append.
        if storage.exists(messages.sparkSession, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream and can take no other messages"
            )
        messages.write.mode("append").parquet(self.path)

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, follow: str | None = None
    ) -> None:
        """Publish a stream of messages with exactly-once semantics."""
        run_stream(
            messages,
            lambda writer: writer.format("parquet").option("path", self.path),
            checkpoint,
            follow,
        )


@dataclass(frozen=True)
class KafkaChannel:
    """A channel backed by a Kafka topic of unkeyed messages. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    kind: MessageFormat
    messages_per_batch: int = MESSAGES_PER_BATCH

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream that starts at the earliest message, or resumes from the query's checkpoint."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return reader.load(subscribe=self.topic, startingOffsets="earliest").selectExpr(
            *self.kind.from_kafka
        )

    def publish(self, messages: DataFrame) -> None:
        self._to_topic(self._values(messages).write).save()

    def publish_stream(
        self, messages: DataFrame, checkpoint: str, follow: str | None = None
    ) -> None:
        """Publish a stream of messages with at-least-once semantics."""
        run_stream(self._values(messages), self._to_topic, checkpoint, follow)

    def _values(self, messages: DataFrame) -> DataFrame:
        return messages.select(col(self.kind.body).alias("value"))

    def _to_topic(self, writer):
        return (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
        )


Channel = FolderChannel | KafkaChannel


def open_channel(
    location: str, message_format: MessageFormat, batch_size: int | None = None
) -> Channel:
    """Return a Kafka channel for a ``kafka://host:port/topic`` URL, or a folder channel for any other location.

    ``batch_size`` limits each micro-batch to that many messages for a topic, or that many files for a folder.
    """
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaChannel(
            url.netloc,
            url.path.lstrip("/"),
            message_format,
            batch_size or MESSAGES_PER_BATCH,
        )
    return FolderChannel(location, message_format, batch_size or FILES_PER_BATCH)
