"""Drain a queue backlog in micro-batches with a bounded number of messages.

A channel can only limit a batch by file count or, approximately, by offsets, and a single file may hold the entire
backlog. Pending messages are therefore spooled to files of a known size first, and the consumer reads as many files
per batch as its limit allows. Each stage has its own checkpoint and can be stopped and resumed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from bankweave.domain import MATCH_THRESHOLD
from bankweave.operators.fuzzy import fuzzy_join
from bankweave.operators.joins import MATCH
from bankweave.sinks.batches import BATCH_COLUMN, BatchTable
from bankweave.sources.tables import read_table
from bankweave.streaming.channels import QUEUE, FolderChannel
from bankweave.streaming.consumers import consume_batches, enrich_stream
from bankweave.streaming.messages import parse_queue_complaints
from bankweave.streaming.replay import stream_archived_queue
from bankweave.workspace import cached, new_scratch_path, choose_partition_count

MAX_ROWS_PER_FILE = 250_000

_LINK_SCHEMA = "batch_number bigint, message_id bigint, bank_line_id bigint"
_BATCH_STATS_SCHEMA = "batch_number bigint, received bigint, matched bigint"


def stream_bounded_batches(
    messages: DataFrame, max_batch_size: int, root: str
) -> DataFrame:
    """Stream the pending queue messages in batches of 1 to ``max_batch_size`` messages."""
    if max_batch_size < 1:
        raise ValueError("a batch must hold at least one delivery")
    spark = messages.sparkSession
    files_per_batch = ceil(max_batch_size / MAX_ROWS_PER_FILE)
    spool = BatchTable(spark, f"{root}/files", QUEUE.schema)

    def spool_batch(batch_df: DataFrame, batch_id: int) -> None:
        if row_count := batch_df.count():
            num_partitions = choose_partition_count(
                spark,
                row_count,
                fewest_rows=MAX_ROWS_PER_FILE,
                most_rows=8 * MAX_ROWS_PER_FILE,
            )
            writer = batch_df.repartition(num_partitions).write.option(
                "maxRecordsPerFile", max_batch_size // files_per_batch
            )
            spool.commit(writer.parquet, batch_id)

    consume_batches(messages, spool_batch, f"{root}/checkpoint")
    return FolderChannel(
        f"{spool.path}/{BATCH_COLUMN}=*", QUEUE, files_per_batch
    ).subscribe(spark)


def link_deliveries(messages: DataFrame, banks: DataFrame) -> DataFrame:
    """Fuzzy-match raw institution names to the registry, returning ``message_id`` and ``bank_line_id`` (null if unmatched)."""
    complaints_df = parse_queue_complaints(messages).select("message_id", "instituicao")
    registry_df = banks.select("nome", "line_id")
    joined_df = fuzzy_join(
        complaints_df,
        registry_df,
        "instituicao",
        "nome",
        ["line_id"],
        MATCH_THRESHOLD,
        "left",
    )
    return joined_df.select("message_id", col(MATCH)["line_id"].alias("bank_line_id"))


def process_backlog(
    messages: DataFrame,
    load_banks: Callable[[], DataFrame],
    max_batch_size: int,
    root: str,
) -> BatchTable:
    """Link all pending messages to banks, append the results to ``links`` under ``root``, and stop.

    Each batch has at most ``max_batch_size`` messages. Its rows and statistics are committed atomically before the
    next batch starts.
    """
    links = BatchTable(messages.sparkSession, f"{root}/links", _LINK_SCHEMA)

    def write_batch(linked_df: DataFrame, batch_id: int) -> None:
        with cached(
            linked_df.withColumn("batch_number", lit(batch_id + 1).cast("bigint"))
        ) as batch_df:
            counts = count("*").alias("received"), count("bank_line_id").alias(
                "matched"
            )
            links.append(
                batch_df,
                batch_id,
                {"account": batch_df.groupBy("batch_number").agg(*counts)},
            )

    batches = stream_bounded_batches(messages, max_batch_size, f"{root}/spool")
    enrich_stream(
        batches, load_banks, link_deliveries, write_batch, f"{root}/checkpoint"
    )
    return links


def read_batch_stats(links: BatchTable) -> DataFrame:
    """Read the ``received`` and ``matched`` message counts for each committed batch."""
    return links.read_attached("account", _BATCH_STATS_SCHEMA)


def queue_backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue in batches of about one fifth of its size, linking each message to its registry bank."""
    max_batch_size = max(
        ceil(read_table(spark, data_dir, "queue_messages").count() / 5), 10
    )
    load_banks = partial(read_table, spark, data_dir, "banks")
    return process_backlog(
        stream_archived_queue(spark, data_dir),
        load_banks,
        max_batch_size,
        new_scratch_path(spark, "backlog"),
    ).read()
