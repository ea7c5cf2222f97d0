"""Helpers for running checkpointed streaming queries.

Every job takes ``follow``. If it is unset, the job processes all available data and stops (``availableNow``). If it
is a trigger interval such as ``"30 seconds"``, the job polls for new data until it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing, nullcontext
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bankweave.session import session_settings
from bankweave.sinks.batches import BatchTable
from bankweave.workspace import BatchCache, cached, temporary_results

BatchHandler = Callable[[DataFrame, int], None]

# RocksDB keeps state on executor disk instead of the heap, and changelog checkpointing saves only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_stream(
    stream: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint: str,
    follow: str | None = None,
) -> None:
    """Write the stream to the sink set up by ``configure_sink`` and await termination, raising any query failure."""
    spark = stream.sparkSession
    trigger = {"processingTime": follow} if follow else {"availableNow": True}
    writer = (
        configure_sink(stream.writeStream)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # Cap file listing parallelism. Spark would otherwise launch one task per new file just to look up its size.
    listing_settings = {
        _LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, _STATE_SETTINGS | listing_settings):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def consume_batches(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, follow: str | None = None
) -> None:
    """Call ``handler`` with each micro-batch and its id. A restart may replay the last batch with the same id.

    Many runs have only one batch, so caching results across batches starts with the second.
    """
    batch_cache = BatchCache(stream.sparkSession)
    batch_counter = count()

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_results(batch.sparkSession), (
            batch_cache.batch() if next(batch_counter) else nullcontext()
        ):
            handler(batch, batch_id)

    with closing(batch_cache):
        run_stream(
            stream,
            lambda writer: writer.foreachBatch(handle_with_cleanup),
            checkpoint,
            follow,
        )


def append_table(stream: DataFrame, root: str, follow: str | None = None) -> DataFrame:
    """Append each row exactly once to the Parquet table ``rows`` under ``root``, and return that table."""
    path = f"{root}/rows"
    run_stream(
        stream,
        lambda writer: writer.format("parquet").option("path", path),
        f"{root}/checkpoint",
        follow,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def append_csv(stream: DataFrame, root: str, follow: str | None = None) -> DataFrame:
    """Like ``append_table``, but write CSV files, each with a header row."""
    output = BatchTable(stream.sparkSession, f"{root}/rows", stream.schema, "csv")
    consume_batches(stream, output.append, f"{root}/checkpoint", follow)
    return output.read()


def enrich_stream(
    stream: DataFrame,
    load_lookup: Callable[[], DataFrame],
    link: Callable[[DataFrame, DataFrame], DataFrame],
    write_batch: BatchHandler,
    checkpoint: str,
    follow: str | None = None,
) -> None:
    """Pass ``link(batch, lookup)`` to ``write_batch`` for each micro-batch, reloading the lookup to pick up changes.

    If the lookup cannot be loaded, the job fails before writing any output for that batch.
    """

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_batch(link(batch, load_lookup()), batch_id)

    consume_batches(stream, enrich_batch, checkpoint, follow)
