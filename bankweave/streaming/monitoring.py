"""Monitoring jobs for the queue and topic: match rates, consumer progress and most frequent senders."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from bankweave.domain import clean_reported_name
from bankweave.operators.running import running_max, with_running_aggregates
from bankweave.sinks.batches import BatchTable, MergedTable
from bankweave.sources.tables import read_table
from bankweave.streaming.channels import TOPIC
from bankweave.streaming.consumers import consume_batches
from bankweave.streaming.messages import (
    POSITION_COLUMNS,
    parse_queue_complaints,
    parse_topic_complaints,
)
from bankweave.streaming.replay import (
    stream_archived_queue,
    stream_archived_topic,
    replay_with_restart,
)
from bankweave.streaming.topic_job import link_messages, lookup_loader
from bankweave.workspace import materialize, new_scratch_path

MICROS_PER_HOUR = 3_600_000_000

# A sketch of this size overestimates by at most 0.022% of all messages. A 0.075% threshold therefore reports every
# name with a share of at least 0.1% and none below 0.05%. At most 2,000 names can reach a 0.05% share.
MAX_TRACKED_NAMES = 10_000
MIN_FREQUENT_SHARE = 0.00075
MAX_FREQUENT_NAMES = 2_000

_HOURLY_COUNT_COLUMNS = ["messages", "readable", "named", "matched", "matched_exactly"]
_PROGRESS_AGGREGATES = {
    "messages": F.sum,
    "payload_bytes": F.sum,
    "first_offset": F.min,
    "next_offset": F.max,
    "late_messages": F.sum,
    "latest_time": F.max,
}


def count_hourly_matches(
    messages: DataFrame,
    load_lookup: Callable[[], DataFrame],
    root: str,
    follow: str | None = None,
) -> DataFrame:
    """Update the ``counts`` table by UTC event-time hour, including late messages, and return the match rates."""
    counts = _totals_table(
        messages.sparkSession,
        f"{root}/counts",
        "hour",
        dict.fromkeys(_HOURLY_COUNT_COLUMNS, F.sum),
    )
    event_time = unix_micros("produced_at")
    score = col("score")
    conditions = [
        lit(True),
        col("readable"),
        col("clean_name").isNotNull(),
        score.isNotNull(),
        score.eqNullSafe(100),
    ]

    def merge_counts(linked: DataFrame, batch_id: int) -> None:
        indicators = (
            condition.cast("bigint").alias(name)
            for name, condition in zip(_HOURLY_COUNT_COLUMNS, conditions)
        )
        counts.merge(linked.select("hour", *indicators), batch_id)

    hour = (event_time - pmod(event_time, MICROS_PER_HOUR)).alias("hour")
    link_messages(
        parse_topic_complaints(messages).select(hour, "readable", "clean_name"),
        load_lookup,
        merge_counts,
        root,
        follow,
    )
    match_rate = (col("matched") / col("messages")).alias("match_rate")
    return counts.read().select(
        timestamp_micros("hour").alias("hour_start"), *_HOURLY_COUNT_COLUMNS, match_rate
    )


def track_progress(
    messages: DataFrame, root: str, follow: str | None = None
) -> DataFrame:
    """Track message and byte counts, first and next offsets, missing offsets and late messages per topic partition.

    A message is late if one at a lower offset in its partition was produced over an hour after it. Batches must arrive
    in offset order. Each partition's latest event time is carried into a batch as a null-offset row, which sorts first.
    """
    totals = _totals_table(
        messages.sparkSession,
        f"{root}/progress",
        "topic_partition",
        _PROGRESS_AGGREGATES,
    )
    offset = col("topic_offset")
    event_time = col("latest_time")

    def update_progress(batch: DataFrame, batch_id: int) -> None:
        with_state = batch.unionByName(
            totals.read().select("topic_partition", event_time),
            allowMissingColumns=True,
        )
        aggregates = {"latest_before": running_max(event_time)}
        with_max_time = with_running_aggregates(
            materialize(with_state), ["topic_partition"], ["topic_offset"], aggregates
        )
        late_flag = when(
            col("latest_before") - event_time > MICROS_PER_HOUR, 1
        ).otherwise(0)
        metrics = {
            "messages": lit(1),
            "first_offset": offset,
            "next_offset": offset + 1,
            "late_messages": late_flag,
        }
        totals.merge(
            with_max_time.filter(offset.isNotNull()).withColumns(metrics), batch_id
        )

    payload_bytes = coalesce(length("payload"), lit(0)).alias("payload_bytes")
    message_metadata = messages.select(
        *POSITION_COLUMNS,
        unix_micros("produced_at").alias("latest_time"),
        payload_bytes,
    )
    consume_batches(message_metadata, update_progress, f"{root}/checkpoint", follow)
    missing_offsets = (
        col("next_offset") - col("first_offset") - col("messages")
    ).alias("missing_offsets")
    progress_columns = ["messages", "payload_bytes", "first_offset", "next_offset"]
    return totals.read().select(
        "topic_partition", *progress_columns, missing_offsets, "late_messages"
    )


def track_frequent_senders(
    messages: DataFrame, root: str, follow: str | None = None
) -> DataFrame:
    """Accumulate the queue's institution names in a fixed-size top-k sketch and return the most frequent ones.

    Each task builds a partial sketch of its rows. Each micro-batch stores one row with the cumulative sketch.
    """
    spark = messages.sparkSession
    names = parse_queue_complaints(messages).select(
        clean_reported_name().alias("clean_name")
    )
    aggregates = [
        count("*").alias("total_messages"),
        call_function(
            "approx_top_k_accumulate", col("clean_name"), lit(MAX_TRACKED_NAMES)
        ).alias("sketch"),
    ]
    sketch_table = BatchTable(spark, f"{root}/summaries", names.agg(*aggregates).schema)

    def update_sketch(batch: DataFrame, batch_id: int) -> None:
        sketches = (
            batch.dropna()
            .agg(*aggregates)
            .union(sketch_table.read(batch_id - 1, batch_id - 1))
            .coalesce(1)
        )
        merged_sketch = call_function(
            "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_NAMES)
        )
        sketch_table.append(
            sketches.agg(F.sum("total_messages"), merged_sketch).toDF(
                *sketches.columns
            ),
            batch_id,
        )

    consume_batches(names, update_sketch, f"{root}/checkpoint", follow)
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(MAX_FREQUENT_NAMES)
    )
    return (
        sketch_table.read(sketch_table.last_id())
        .select(
            "total_messages", inline(estimates).alias("clean_name", "message_estimate")
        )
        .filter(col("message_estimate") >= MIN_FREQUENT_SHARE * col("total_messages"))
        .select("clean_name", "total_messages", "message_estimate")
    )


def _totals_table(
    spark: SparkSession, path: str, key: str, aggregates: dict[str, Callable]
) -> MergedTable:
    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
        )

    return MergedTable(
        spark,
        path,
        ", ".join(f"{name} bigint" for name in [key, *aggregates]),
        aggregate_by_key,
    )


def stream_hourly_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly message count and the share of messages that match a bank."""
    messages = stream_archived_topic(spark, data_dir)
    return count_hourly_matches(
        messages, lookup_loader(spark, data_dir), new_scratch_path(spark, "match-rate")
    )


def stream_consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer progress and late message counts per topic partition across a restart."""
    root = new_scratch_path(spark, "progress")
    messages = read_table(spark, data_dir, "topic_messages")
    return replay_with_restart(
        messages, TOPIC, col("topic_offset"), partial(track_progress, root=root)
    )


def approx_frequent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent institutions on the queue without keeping a count for every name."""
    return track_frequent_senders(
        stream_archived_queue(spark, data_dir), new_scratch_path(spark, "senders")
    )


PARTITION_PROGRESS_SQL = """
SELECT topic_partition, count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) + 1 AS next_offset,
       next_offset - first_offset - messages AS missing_offsets,
       count(*) FILTER (epoch_us(latest) - epoch_us(produced_at) > 3600000000) AS late_messages
FROM (SELECT *, max(produced_at) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS latest
      FROM topic_messages)
GROUP BY 1"""
