"""Detect topic reports whose institution and quarter also appeared on the queue in the preceding 24 hours.

A stream-stream join would pair every report of a high-volume institution with each of its queue messages, and its
watermark would drop late data. Instead, both streams are appended to an event log. Each micro-batch recomputes the
affected institutions and days with a running sum, in which a queue message counts for 24 hours after it is sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import last_per_key
from bankweave.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from bankweave.plans.complaint_history import QUARTER_KEY, with_quarter_key
from bankweave.sinks.batches import BatchTable, MergedTable
from bankweave.streaming.consumers import consume_batches
from bankweave.streaming.messages import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    parse_queue_complaints,
    parse_topic_complaints,
)
from bankweave.streaming.replay import stream_archived_queue, stream_archived_topic
from bankweave.workspace import materialize, new_scratch_path, store

MICROS_PER_DAY = 86_400_000_000

_KEYED_SCHEMA = f"{POSITION_SCHEMA}, clean_name string, year_quarter string"
# Tie-break order for events with the same timestamp, which makes both bounds of the 24-hour window inclusive.
_SENT, _REPORTED, _EXPIRED = range(3)


def build_channel_events(topic: DataFrame, queue: DataFrame) -> DataFrame:
    """Union both channels into events with a key and ``time``, plus a topic position or a queue ``message_id``."""
    reports = with_quarter_key(parse_topic_complaints(topic, ["ano", "trimestre"]))
    queue_messages = with_quarter_key(parse_queue_complaints(queue))
    return reports.select(
        *POSITION_COLUMNS, *QUARTER_KEY, unix_micros("produced_at").alias("time")
    ).unionByName(
        queue_messages.select(
            *QUARTER_KEY, unix_micros("sent_at").alias("time"), "message_id"
        ),
        allowMissingColumns=True,
    )


def count_preceding_messages(events: DataFrame) -> DataFrame:
    """Return the reports with queue messages in the preceding 24 hours, with their count and the latest message id."""
    event_time = col("time")
    is_report = col("message_id").isNull()

    def delta_struct(timestamp: Column, event_type: int, delta: int) -> Column:
        return struct(
            timestamp.alias("moment"),
            lit(event_type).alias("kind"),
            lit(delta).alias("change"),
        )

    queue_deltas = array(
        delta_struct(event_time, _SENT, 1),
        delta_struct(event_time + MICROS_PER_DAY, _EXPIRED, -1),
    )
    deltas = materialize(events.distinct()).select(
        "*",
        inline(
            when(is_report, array(delta_struct(event_time, _REPORTED, 0))).otherwise(
                queue_deltas
            )
        ),
    )
    aggregates = {
        "queue_count": running_sum(col("change")),
        "last": running_max(when(~is_report, struct(event_time, "message_id"))),
    }
    return (
        with_running_aggregates(
            deltas,
            QUARTER_KEY,
            ["moment", "kind", "message_id", *POSITION_COLUMNS],
            aggregates,
        )
        .filter(is_report & (col("queue_count") > 0))
        .select(
            *POSITION_COLUMNS,
            *QUARTER_KEY,
            "queue_count",
            col("last.message_id").alias("last_message_id"),
        )
    )


def flag_repeats(
    topic: DataFrame, queue: DataFrame, root: str, follow: str | None = None
) -> MergedTable:
    """Upsert into ``repeats`` under ``root`` from both streams. Counts only increase, so the highest one is kept."""
    spark = topic.sparkSession
    event_log = BatchTable(
        spark, f"{root}/events", f"{_KEYED_SCHEMA}, time bigint, message_id bigint"
    )
    repeats = MergedTable(
        spark,
        f"{root}/repeats",
        f"{_KEYED_SCHEMA}, queue_count bigint, last_message_id bigint",
        lambda df: last_per_key(df, POSITION_COLUMNS, ["queue_count"]),
    )

    def update_repeats(batch: DataFrame, batch_id: int) -> None:
        event_log.append(batch.dropna(subset=QUARTER_KEY), batch_id)
        events = event_log.read(batch_id, batch_id)
        if batch_id:
            events = events.unionByName(
                _filter_adjacent_day_events(event_log.read(last=batch_id - 1), events)
            )
        repeats.merge(count_preceding_messages(events), batch_id)

    consume_batches(
        build_channel_events(topic, queue), update_repeats, f"{root}/checkpoint", follow
    )
    return repeats


def _filter_adjacent_day_events(
    previous_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the previous events that share a key with a new event and fall on the same or an adjacent day."""
    day = floor(col("time").cast("decimal(19,0)") / MICROS_PER_DAY).cast("bigint")
    days = new_events.select(
        *QUARTER_KEY, explode(sequence(day - 1, day + 1)).alias("day")
    ).distinct()
    affected_days = store(days, first_day=F.min("day"))
    # A literal lower bound on time can be pushed down, so the scan skips old event log files.
    recent_events = previous_events.filter(
        col("time") >= lit(affected_days.measures["first_day"]) * MICROS_PER_DAY
    )
    return join_lookup(
        recent_events.withColumn("day", day),
        affected_days,
        [*QUARTER_KEY, "day"],
        "left_semi",
    ).drop("day")


def stream_cross_channel_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag topic reports whose institution and quarter also appeared on the queue in the preceding 24 hours."""
    topic = stream_archived_topic(spark, data_dir)
    queue = stream_archived_queue(spark, data_dir)
    return flag_repeats(topic, queue, new_scratch_path(spark, "repeats")).read()
