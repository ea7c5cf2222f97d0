"""Replay archived queue and topic messages to consumers, as in a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, lit

from bankweave.sources.tables import table_path
from bankweave.streaming.channels import QUEUE, TOPIC, FolderChannel, MessageFormat
from bankweave.workspace import new_scratch_path


def stream_archived_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _open_archive_channel(data_dir, "queue_messages", QUEUE).subscribe(spark)


def stream_archived_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _open_archive_channel(data_dir, "topic_messages", TOPIC).subscribe(spark)


def replay_with_restart(
    messages: DataFrame,
    message_format: MessageFormat,
    order: Column,
    consumer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish all messages to a new channel in two parts, split at the mean of the numeric column ``order``.

    The consumer runs after each part. Its second result is returned, and depends on the state saved by the first run.
    """
    spark = messages.sparkSession
    channel = FolderChannel(new_scratch_path(spark, "channel"), message_format)
    (split_point,) = messages.agg(avg(order)).first()
    in_first_part = coalesce(order <= lit(split_point), lit(True))
    for condition in (in_first_part, ~in_first_part):
        channel.publish(messages.filter(condition))
        result = consumer(channel.subscribe(spark))
    return result


def _open_archive_channel(
    data_dir: str, table: str, message_format: MessageFormat
) -> FolderChannel:
    """Open an archived table through a glob matching only its path, since a file stream rejects a single-file path."""
    folder, name = table_path(data_dir, table).rsplit("/", 1)
    return FolderChannel(f"{folder}/{{{name}}}", message_format)
