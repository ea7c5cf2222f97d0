"""Shared Spark helpers for the corpus operators: Arrow UDFs, per-worker caching, row keys and sampling."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from bankweave.functions.columns import ColumnLike, column
from bankweave.llm.arrays import lengths_to_bounds, find_run_starts
from bankweave.operators.joins import join_lookup

SLICE_BYTES = 1 << 20


def to_valid_text(text: ColumnLike) -> Column:
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct(*map(column, df.columns)).alias("row")


def document_key() -> Column:
    """Return a sortable document key that handles duplicate and null ids: ordered by id (nulls last), then text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def find_first_occurrences(hashes_df: DataFrame) -> DataFrame:
    """Pair each ``key`` with the smallest key that shares its ``hash`` (as ``earlier``), excluding self-pairs."""
    key_ranges_df = hashes_df.groupBy("hash").agg(
        F.min("key").alias("earlier"), F.max("key").alias("last")
    )
    duplicate_hashes_df = key_ranges_df.filter("earlier < last").drop("last")
    return (
        join_lookup(hashes_df, duplicate_hashes_df, ["hash"])
        .filter("earlier < key")
        .select("key", "earlier")
    )


def deterministic_uniform(*cols: ColumnLike) -> Column:
    """Hash the columns to a pseudo-random number from 0 to 1 that is stable across task retries."""
    return xxhash64(*cols) / 2.0**64 + 0.5


def bounded_sample(
    df: DataFrame, row_count: int, max_rows: int, sample_key: Column
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``sample_key``.

    A prefilter limits the rows transferred from tasks to about twice ``max_rows``.
    """
    return (
        df.filter(sample_key <= (2 * max_rows + 20) / max(row_count, 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnLike,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing about ``slice_bytes`` of text per call. Texts are never split."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        cumulative_bytes = np.cumsum(
            pc.binary_length(columns[0]).to_numpy(), dtype=np.int64
        )
        slice_ranges = pairwise(
            [*find_run_starts(cumulative_bytes // slice_bytes), len(cumulative_bytes)]
        )
        return pa.concat_arrays(
            [
                func(*(values[start:end] for values in columns))
                for start, end in slice_ranges
            ]
        )

    return arrow_udf(apply_in_slices, return_type)(to_valid_text(text), *extra_cols)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches with about ``target_bytes`` of ``text`` each.

    The output batch boundaries do not depend on how the input is batched.
    """
    buffer, current_batch_id, byte_offset = [], 0, 0
    for batch in batches:
        bounds = byte_offset + lengths_to_bounds(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        batch_ids = bounds[:-1] // target_bytes
        byte_offset = bounds[-1]
        for start, end in pairwise([*find_run_starts(batch_ids), len(batch)]):
            if batch_ids[start] != current_batch_id:
                yield pa.concat_batches(buffer)
                buffer, current_batch_id = [], batch_ids[start]
            buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


def struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WorkerCache:
    """Lazily evaluate ``factory(*args)`` once per Python worker and cache the result across tasks.

    The arguments are broadcast, so their size must be bounded. A restarted worker rebuilds the value.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args: Any):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            factory, args = pickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
        return cache["built"]
