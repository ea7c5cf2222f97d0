"""Parse complaints from queue and topic messages. The parsers are stateless and work on streaming or batch input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    map_entries,
    raise_error,
    when,
)

from bankweave.domain import COMPLAINTS_LAYOUT, clean_reported_name
from bankweave.functions.json_records import extract_json_types, extract_json_values
from bankweave.functions.lines import split_fields
from bankweave.layout import Layout
from bankweave.sources.tables import read_table

# Files are published line by line, including their header rows.
HEADER_PREFIX = "Ano;"
POSITION_COLUMNS = ["topic_partition", "topic_offset"]
POSITION_SCHEMA = "topic_partition bigint, topic_offset bigint"


def require_message_ids(messages: DataFrame) -> DataFrame:
    """Fail the job on a null ``message_id``, since deduplication would treat all such messages as redeliveries."""
    return messages.withColumn(
        "message_id", coalesce("message_id", raise_error("a queue message has no id"))
    )


def parse_queue_complaints(messages: DataFrame) -> DataFrame:
    """Return ``message_id``, ``sent_at`` and the 14 positional complaint fields, which are all null for header rows."""
    fields = when(
        ~col("message_body").startswith(HEADER_PREFIX),
        split_fields("message_body", ";"),
    )
    with_fields = require_message_ids(messages).withColumn("fields", fields)
    return with_fields.select(
        "message_id", "sent_at", *COMPLAINTS_LAYOUT.by_position("fields")
    )


def parse_topic_complaints(
    messages: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON payload, adding a ``readable`` flag, ``instituicao``, ``clean_name`` and any extra ``fields``."""
    layout = Layout(
        *(COMPLAINTS_LAYOUT[name] for name in dict.fromkeys([*fields, "instituicao"]))
    )
    return (
        messages.withColumn("members", extract_json_values("payload", layout.headers))
        .select(
            *messages.columns,
            col("members").isNotNull().alias("readable"),
            *layout.by_position("members"),
        )
        .withColumn("clean_name", clean_reported_name())
    )


def topic_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON payload schema: message count and first and last occurrence of each key and value type."""
    return (
        read_table(spark, data_dir, "topic_messages")
        .select(
            "produced_at", map_entries(extract_json_types("payload")).alias("members")
        )
        # Most messages share the same schema, so pre-aggregate before exploding the entries.
        .groupBy("members")
        .agg(
            count("*").alias("messages"),
            F.min("produced_at").alias("first"),
            F.max("produced_at").alias("last"),
        )
        .select("*", inline("members").alias("member_name", "value_kind"))
        .groupBy("member_name", "value_kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
