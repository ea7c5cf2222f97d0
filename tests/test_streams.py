"""Test that the streaming jobs match an uninterrupted run, regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bankweave.streaming import cross_channel, monitoring, queue_tables
from bankweave.streaming.channels import (
    QUEUE,
    TOPIC,
    FolderChannel,
    KafkaChannel,
    open_channel,
)
from tests.brute_force import messages
from tests.comparing import assert_same_rows, rows_of
from tests.test_estimates import assert_frequent_senders


def run_with_restart(tables, tmp_path, consumer, table_names, ordered=False):
    """Stream the tables in two batches, then restart as if the last batch had been written but not committed."""
    channel_kinds = {"queue_messages": QUEUE, "topic_messages": TOPIC}

    def run_job():
        streams = (
            FolderChannel(str(tmp_path / name), channel_kinds[name]).subscribe(
                tables.spark
            )
            for name in table_names
        )
        return consumer(*streams, str(tmp_path / "job"))

    for batch_id in range(2):
        for name in table_names:
            table = pq.read_table(tables.path(name))
            rows = (
                table
                if ordered
                else table.take(random.Random(0).sample(range(len(table)), len(table)))
            )
            (tmp_path / name).mkdir(exist_ok=True)
            batch = rows[len(rows) // 2 :] if batch_id else rows[: len(rows) // 2]
            pq.write_table(batch, tmp_path / name / f"{batch_id}.parquet")
        run_job()
    for commit_file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    return run_job()


def publish_names(spark, channel, *names):
    rows = [(message_id, f"2021;1º;;;;{name}") for message_id, name in enumerate(names)]
    channel.publish(
        spark.createDataFrame(rows, "message_id bigint, message_body string")
    )


def raise_connection_error():
    raise ConnectionError("the database is down")


def test_messages_are_counted_exactly_once(odd_tables, tmp_path):
    def consumer(stream_df, job_dir):
        return monitoring.count_hourly_matches(
            stream_df, lambda: odd_tables.read("bank_lookup"), job_dir
        )

    rates_df = run_with_restart(odd_tables, tmp_path, consumer, ["topic_messages"])
    assert_same_rows(rates_df, messages.hourly_match_rates(odd_tables))


def test_duplicate_detection_includes_late_messages_on_either_channel(
    odd_tables, tmp_path, any_limits
):
    duplicates_table = run_with_restart(
        odd_tables,
        tmp_path,
        cross_channel.flag_repeats,
        ["topic_messages", "queue_messages"],
    )
    assert_same_rows(duplicates_table.read(), messages.repeats(odd_tables))


def test_partition_progress_matches_uninterrupted_run(odd_tables, tmp_path):
    progress_df = run_with_restart(
        odd_tables,
        tmp_path,
        monitoring.track_progress,
        ["topic_messages"],
        ordered=True,
    )
    assert_same_rows(
        progress_df, rows_of(odd_tables.sql(monitoring.PARTITION_PROGRESS_SQL))
    )


def test_redeliveries_are_deduplicated_after_restart(odd_tables, tmp_path):
    deduplicated_df = run_with_restart(
        odd_tables, tmp_path, queue_tables.land_once, ["queue_messages"]
    )
    assert_same_rows(
        deduplicated_df, rows_of(odd_tables.sql(queue_tables.DISTINCT_MESSAGES_SQL))
    )


def test_older_message_does_not_overwrite_newer_one(odd_tables, tmp_path):
    latest_table = run_with_restart(
        odd_tables, tmp_path, queue_tables.keep_latest_figures, ["queue_messages"]
    )
    assert_same_rows(
        latest_table.read(),
        rows_of(odd_tables.sql(queue_tables.LATEST_SENT_FIGURES_SQL)),
    )


def test_frequent_senders_state_persists_across_restarts(odd_tables, tmp_path):
    senders_df = run_with_restart(
        odd_tables, tmp_path, monitoring.track_frequent_senders, ["queue_messages"]
    )
    assert_frequent_senders(senders_df, odd_tables)


@pytest.mark.parametrize("kind", [QUEUE, TOPIC], ids=["queue", "topic"])
def test_kafka_records_map_to_message_schema(spark, kind):
    channel = open_channel("kafka://broker.example:9092/reports", kind)
    assert channel == KafkaChannel("broker.example:9092", "reports", kind)
    records_df = spark.createDataFrame(
        [], "partition int, offset bigint, timestamp timestamp, value binary"
    )
    assert (
        records_df.selectExpr(*kind.from_kafka).dtypes
        == spark.createDataFrame([], kind.schema).dtypes
    )
