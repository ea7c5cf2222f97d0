"""Sharded lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

The leading bits of a hash select its shard file, the next bits select a bucket in that shard's directory, and only the
following 32 bits are stored. Each bucket holds a few entries, so the false positive rate is about one in a billion
lookups. Rows are dictionary-encoded per shard, so an entry takes about six bytes.
"""

from __future__ import annotations

import uuid
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from bankweave.llm.arrays import lengths_to_bounds, combine, distinct, find_run_starts
from bankweave.storage import resolve_executor_path

_MAX_OPEN_FILES = 20_000
_MAX_FETCHED_BYTES = 1 << 30


class ShardedHashTable(NamedTuple):
    """A table of ``2 ** shard_bits`` files at the shared storage URI ``location``, with ``width`` values per entry."""

    location: str
    shard_bits: int
    width: int

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 1 >> 63 - self.shard_bits).view(np.int64)

    def write_shard(
        self, shard_id: int, sorted_hashes: np.ndarray, values: np.ndarray
    ) -> None:
        """Write one shard file atomically. The write is idempotent, so task retries are safe."""
        bucket_bits = max(1, len(sorted_hashes).bit_length() - 3)
        buckets, remainders = _split_hashes(
            sorted_hashes << self.shard_bits, bucket_bits
        )
        unique_indices, codes = distinct(combine(values))
        shard = _Shard(
            lengths_to_bounds(np.bincount(buckets, minlength=1 << bucket_bits)).astype(
                np.uint32
            ),
            remainders,
            codes.astype(np.min_scalar_type(len(unique_indices))),
            values[:, unique_indices]
            .T.astype(np.min_scalar_type(values.max(initial=0)))
            .ravel(),
        )
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in shard],
            shard._fields,
        )
        filesystem, path = resolve_executor_path(f"{self.location}/{shard_id}.arrow")
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)


class _Shard(NamedTuple):
    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that are present and their dictionary codes, by binary search per bucket.

        The shard bits must already be shifted out of ``hashes``.
        """
        buckets, targets = _split_hashes(hashes, len(self.directory).bit_length() - 1)
        positions = self.directory[buckets].astype(np.int64)
        ends = self.directory[buckets + 1].astype(np.int64)
        non_empty = np.flatnonzero(ends > positions)
        positions = positions[non_empty]
        last_positions = ends[non_empty] - 1
        targets = targets[non_empty]
        for power in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probes = np.minimum(positions + (1 << power), last_positions)
            positions = np.where(self.remainders[probes] <= targets, probes, positions)
        is_match = self.remainders[positions] == targets
        return non_empty[is_match], self.codes[positions[is_match]]


class HashTableReader:
    """Memory-maps shard files lazily, so that workers on the same host share one copy in the page cache.

    This requires locally mounted shared storage. Shards on any other filesystem are fetched into a bounded cache.
    """

    def __init__(self):
        self._open: dict[str, tuple[_Shard, int]] = {}
        self._fetched_bytes = 0

    def lookup(self, table: ShardedHashTable, hashes: np.ndarray) -> np.ndarray:
        """Return one column of values per hash, with zeros for absent hashes. Each shard is accessed once, in order."""
        unique_indices, inverse = distinct(hashes)
        unique_hashes = hashes[unique_indices]
        values = np.zeros((len(unique_indices), table.width), np.int64)
        shard_ids = table.shards_of(unique_hashes)
        for start, end in pairwise(
            [*find_run_starts(shard_ids).tolist(), len(shard_ids)]
        ):
            shard = self._shard(f"{table.location}/{shard_ids[start]}.arrow")
            match_indices, codes = shard.find(
                unique_hashes[start:end] << table.shard_bits
            )
            values[start + match_indices] = shard.rows.reshape(-1, table.width).take(
                codes, axis=0
            )
        return values.take(inverse, axis=0).T

    def _shard(self, uri: str) -> _Shard:
        if uri not in self._open:
            while (
                len(self._open) >= _MAX_OPEN_FILES
                or self._fetched_bytes > _MAX_FETCHED_BYTES
            ):
                # Evict the most recently opened shard: access is cyclic, so it is the last to be needed again.
                self._fetched_bytes -= self._open.popitem()[1][1]
            filesystem, path = resolve_executor_path(uri)
            is_local = isinstance(filesystem, pyarrow.fs.LocalFileSystem)
            with (
                pa.memory_map(path) if is_local else filesystem.open_input_file(path)
            ) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._open[uri] = _Shard(
                *(array.values.to_numpy() for array in batch.columns)
            ), batch.nbytes * (not is_local)
            self._fetched_bytes += self._open[uri][1]
        return self._open[uri][0]


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 64 - bucket_bits).view(np.int64), (
        hashes << bucket_bits >> 32
    ).astype(np.uint32)
