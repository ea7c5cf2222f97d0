"""Consolidate complaints from the file, queue and topic channels into one row per bank and quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    element_at,
    inline,
    lit,
    struct,
    when,
)

from bankweave.domain import COMPLAINTS_LAYOUT, clean_reported_name, year_quarter
from bankweave.functions.text import remove_pattern
from bankweave.operators.fields import drop_duplicate_rows, union_sources
from bankweave.operators.joins import MATCH
from bankweave.operators.skew import key_hash
from bankweave.plans.names import link_to_banks
from bankweave.sinks.files import write_tables
from bankweave.sources.tables import read_table
from bankweave.streaming.messages import (
    POSITION_COLUMNS,
    parse_queue_complaints,
    parse_topic_complaints,
)
from bankweave.workspace import MaterializedResult, materialize, new_scratch_path, store

# Tie-break order for reports with the same timestamp: channels listed later take precedence.
CHANNELS = ["file", "queue", "topic"]
FIGURES = ["qtd_procedentes", "qtd_total", "clientes_total"]

_CHANNEL_COUNT_COLUMNS = {channel: f"{channel}_reports" for channel in CHANNELS}


def union_channel_reports(
    complaints: DataFrame, queue: DataFrame, topic: DataFrame
) -> DataFrame:
    """Union the typed reports from all channels. ``place`` holds each report's position within its channel.

    Redelivered queue messages are deduplicated, and topic messages with unparseable payloads are dropped.
    """

    def to_reports(
        df: DataFrame, channel: str, timestamp_column: str, position_columns: list[str]
    ) -> DataFrame:
        return df.select(
            lit(channel).alias("channel"),
            col(timestamp_column).alias("reported_at"),
            array(*position_columns).alias("place"),
            clean_reported_name().alias("clean_name"),
            year_quarter().alias("year_quarter"),
            *map(COMPLAINTS_LAYOUT.typed, FIGURES),
        )

    parsed_topic = parse_topic_complaints(topic, ["ano", "trimestre", *FIGURES]).filter(
        "readable"
    )
    # Producers serialize integers as floats when the column contains nulls.
    normalized_topic = parsed_topic.withColumns(
        {name: remove_pattern(name, r"\.0\z") for name in FIGURES}
    )
    return union_sources(
        to_reports(complaints, "file", "received_at", ["line_id"]),
        drop_duplicate_rows(
            to_reports(
                parse_queue_complaints(queue), "queue", "sent_at", ["message_id"]
            )
        ),
        to_reports(normalized_topic, "topic", "produced_at", POSITION_COLUMNS),
    )


def consolidate_channels(reports: DataFrame, lookup: DataFrame, root: str) -> DataFrame:
    """Overwrite and return ``bank_quarters`` under ``root``, with the latest figures and report counts per channel.

    Reports with no matching bank or no quarter are dropped, and counted per channel in ``channel_usage``.
    """
    linked = link_to_banks(
        materialize(_aggregate_by_name_and_quarter(reports)), lookup, "left"
    )
    # Dropped reports are aggregated too, under null keys, so that one join serves both outputs.
    per_bank = linked.groupBy(
        col(MATCH)["banco_id"].alias("banco_id"), "year_quarter"
    ).agg(
        F.max("last").alias("last"),
        *(F.sum(column).alias(column) for column in _CHANNEL_COUNT_COLUMNS.values()),
    )
    latest_channel = element_at(lit(CHANNELS), col("last.channel_number")).alias(
        "channel"
    )
    latest_columns = (f"last.{name}" for name in ["reported_at", *FIGURES])
    has_keys = col("banco_id").isNotNull() & col("year_quarter").isNotNull()
    totals = store(
        per_bank.select(
            "banco_id",
            "year_quarter",
            latest_channel,
            *latest_columns,
            *_CHANNEL_COUNT_COLUMNS.values(),
        ),
        **{
            f"{channel}_all": F.sum(column)
            for channel, column in _CHANNEL_COUNT_COLUMNS.items()
        },
        **{
            f"{channel}_used": F.sum(when(has_keys, col(column)).otherwise(0))
            for channel, column in _CHANNEL_COUNT_COLUMNS.items()
        },
    )
    return write_tables(
        {
            f"{root}/bank_quarters": totals.table.filter(has_keys),
            f"{root}/channel_usage": _summarize_channel_usage(totals),
        }
    )[0]


def _aggregate_by_name_and_quarter(reports: DataFrame) -> DataFrame:
    """Return the latest report (``last``) and per-channel counts, reducing even a skewed name to one row per quarter."""
    keys = ["clean_name", "year_quarter"]
    counts = (
        count_if(col("channel") == channel).alias(column)
        for channel, column in _CHANNEL_COUNT_COLUMNS.items()
    )
    # This aggregation is sort-based and names share long prefixes, so put their hash first for cheaper comparisons.
    return (
        reports.groupBy(key_hash(keys).alias("hash"), *keys)
        .agg(_latest_report().alias("last"), *counts)
        .drop("hash")
    )


def _latest_report() -> Column:
    """Aggregate to the latest report. The struct starts with the sort keys, so ``max`` can re-aggregate the results."""
    channel_number = (
        array_position(lit(CHANNELS), col("channel"))
        .cast("int")
        .alias("channel_number")
    )
    return F.max(struct("reported_at", channel_number, "place", *FIGURES))


def _summarize_channel_usage(totals: MaterializedResult) -> DataFrame:
    """Return the ``used`` and ``dropped`` report counts for each ``channel`` with at least one report."""

    def usage_struct(channel: str) -> Column:
        total, used = (
            lit(totals.measures[f"{channel}_{suffix}"]).cast("bigint")
            for suffix in ("all", "used")
        )
        return struct(
            lit(channel).alias("channel"),
            used.alias("used"),
            (total - used).alias("dropped"),
        )

    usage = totals.table.sparkSession.range(1, numPartitions=1).select(
        inline(array(*map(usage_struct, CHANNELS)))
    )
    return usage.filter(col("used") + col("dropped") > 0)


def all_channels_bank_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate file, queue and topic complaints by bank and quarter."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("complaints", "queue_messages", "topic_messages")
    )
    lookup = read_table(spark, data_dir, "bank_lookup")
    return consolidate_channels(
        union_channel_reports(*sources), lookup, new_scratch_path(spark, "channels")
    )
