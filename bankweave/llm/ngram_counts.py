"""Additive n-gram counts, serialized compactly for the Spark shuffle.

One row per n-gram would be several times larger than the input text. Instead, each task pre-aggregates its n-grams,
which also reduces skew from frequent ones, and emits one compressed block per shard. N-grams are sharded by the hash
of the whole n-gram, so shards stay balanced even when word frequencies are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bankweave.llm.arrays import combine, argsort_hashes, find_run_starts
from bankweave.llm.hash_arrays import ShardedHashTable

PACKED_COUNTS_DDL = "shard long, entries long, widths binary, planes binary"
_PACKED_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "entries": pa.int64(),
        "widths": pa.binary(),
        "planes": pa.binary(),
    }
)


class NgramCounts(NamedTuple):
    """Distinct n-grams in ascending hash order. ``words`` and ``tallies`` are lists of uint64 columns."""

    hashes: np.ndarray
    words: list[np.ndarray]
    tallies: list[np.ndarray]


def aggregate_counts(
    word_columns: Sequence[np.ndarray], count_columns: Sequence[np.ndarray]
) -> NgramCounts:
    hashes = combine(word_columns)
    order = argsort_hashes(hashes)
    hashes = hashes[order]
    starts = find_run_starts(hashes)
    first_rows = order[starts]
    last_positions = np.append(starts, len(order))[1:] - 1
    sums = [
        np.diff(
            np.cumsum(column[order], dtype=np.uint64)[last_positions],
            prepend=np.uint64(0),
        )
        for column in count_columns
    ]
    return NgramCounts(
        hashes[starts], [column[first_rows] for column in word_columns], sums
    )


def pack_counts(counts: NgramCounts, table: ShardedHashTable) -> pa.RecordBatch:
    """Serialize the counts into one compressed block per shard, sorted and delta-encoded by the first word.

    Each column is split into byte planes (bytes of equal significance), omitting unused high-order planes.
    """
    shards = table.shards_of(counts.hashes)
    first_words = counts.words[0]
    starts = find_run_starts(shards)
    low_bits = 64 - table.shard_bits
    order = argsort_hashes(
        counts.hashes >> low_bits << low_bits
        | first_words << 64 - _max_bit_length(first_words) >> table.shard_bits
    )
    first_words, *other_columns = (
        column[order] for column in [*counts.words, *counts.tallies]
    )
    deltas = np.diff(first_words, prepend=np.uint64(0))
    deltas[starts] = first_words[starts]

    columns = [deltas, *other_columns]
    widths = bytes(-(-_max_bit_length(column) // 8) for column in columns)
    planes = np.vstack(
        [
            column.view(np.uint8).reshape(-1, 8)[:, :width].T
            for column, width in zip(columns, widths)
        ]
    )
    planes, codec, shard_bounds = (
        np.ascontiguousarray(planes),
        pa.Codec("zstd", 1),
        np.append(starts, len(shards)),
    )
    packed = [
        codec.compress(planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(shard_bounds.tolist())
    ]
    return pa.record_batch(
        [shards[starts], np.diff(shard_bounds), [widths] * len(packed), packed],
        _PACKED_COUNTS_SCHEMA,
    )


def merge_packed_counts(
    blocks: pa.Table, num_word_columns: int, num_count_columns: int
) -> NgramCounts:
    """Decode the blocks and sum their counts. An empty block is only a placeholder for its shard."""
    sizes = blocks["entries"].to_pylist()
    codec = pa.Codec("zstd")
    offset = 0
    columns = np.zeros((num_word_columns + num_count_columns, sum(sizes), 8), np.uint8)
    values = columns.view(np.uint64)[:, :, 0]
    for size, widths, packed in zip(
        sizes, blocks["widths"].to_pylist(), blocks["planes"].to_pylist()
    ):
        if size:
            block_slice = slice(offset, offset + size)
            offset = offset + size
            planes = iter(
                np.frombuffer(
                    codec.decompress(packed, size * sum(widths)), np.uint8
                ).reshape(-1, size)
            )
            for column, width in zip(columns[:, block_slice], widths):
                for byte_index in range(width):
                    column[:, byte_index] = next(planes)
            values[0, block_slice] = values[0, block_slice].cumsum()
    return aggregate_counts(values[:num_word_columns], values[num_word_columns:])


def _max_bit_length(column: np.ndarray) -> int:
    return int(column.max(initial=0)).bit_length()
