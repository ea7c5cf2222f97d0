"""Pack documents, in order, into training sequences, choosing cut points by dynamic programming.

The corpus is range-partitioned by id into shards, and each shard is packed in chunks of a few megabytes. Cuts are
optimal within a chunk; each chunk may leave one sequence partially filled. Shard and chunk boundaries depend only on
the documents, so the result is deterministic across clusters and task retries.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bankweave.llm.byte_bpe import ByteBpe, read_byte_bpe
from bankweave.llm.tasks import (
    WorkerCache,
    rebatch_by_text_bytes,
    deterministic_uniform,
    to_valid_text,
)
from bankweave.workspace import store

SHARD_BYTES = 8 << 20
CHUNK_BYTES = 4 << 20
# Past this limit, shards grow in size rather than number. This caps the sample used to compute their range bounds.
MAX_SHARDS = 1 << 16

_SAMPLES_PER_SHARD = 16
_PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. The penalties are the cost, in padding tokens, of cutting between or within sentences."""

    sequence_tokens: int = 1024
    end_id: int = 0
    split_document_penalty: int = 8
    split_sentence_penalty: int = 64

    def __post_init__(self):
        if (
            self.sequence_tokens < 1
            or not 0 <= self.split_document_penalty <= self.split_sentence_penalty
        ):
            raise ValueError(f"invalid {self}")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rule: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece, the part of a document that falls in one sequence. A piece covers ``length`` of the
    document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at ``offset`` in sequence ``sequence_id``.
    ``ids`` holds its token ids as little-endian 32-bit integers. Sequence ids increase with document ids but are not
    consecutive.

    Null or empty text yields only ``end_id``, and long text spans multiple sequences. Every row is packed, including
    duplicates. Null ids sort last, and ties are broken by text hash. Other columns are ignored, and empty input
    produces empty output.
    """
    packer = WorkerCache(
        docs.sparkSession, _Packer, read_byte_bpe(tokenizer_path), rule
    )
    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.select(
        doc_id.alias("doc_id"), to_valid_text("text").alias("text")
    ).withColumns(
        {
            "rank": coalesce("doc_id", lit(2**63 - 1)),
            "tie": xxhash64("text"),
            "size": octet_length("text") + 1,
        }
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sequence_id = -1
        for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
            pieces = packer.get().pieces(
                chunk, max(last_sequence_id + 1, chunk["shard"][0].as_py() << 32)
            )
            last_sequence_id = pieces["sequence_id"][-1].as_py()
            yield pieces

    shard_count, shard_id = _assign_shards(keyed_docs, shard_bytes)
    sharded_docs = keyed_docs.withColumn("shard", shard_id).repartitionById(
        shard_count, "shard"
    )
    return sharded_docs.sortWithinPartitions("rank", "tie", "doc_id").mapInArrow(
        pack_partition, _PIECES_DDL
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``length`` and ``ids`` for each sequence, padded unless its length is a power of two."""
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad("ids", 4 * sequence_tokens, lit(padding_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("length") == 1, col("ids")).otherwise(padded_ids)
    )


def find_optimal_cuts(
    boundaries: Iterable[tuple[int, int]], window_size: int, forced_penalty: int
) -> list[int]:
    """Return the cuts from 0 to the last ``(position, penalty)`` boundary that minimize padding plus penalties.

    Padding equals total window capacity minus a constant, so a cut costs ``window_size`` plus its penalty plus the
    cost of the cheapest cut at most ``window_size`` before it. A monotonic queue keeps that cheapest cut at its head.
    A cut that is not on a boundary incurs ``forced_penalty`` and is only worthwhile if it fills a window, so it is
    considered only when the head falls out of range.
    """
    candidates = deque([(0, 0, None)])
    for boundary, penalty in boundaries:
        position = None
        while position != boundary:
            head = candidates[0]
            if head[1] + window_size < boundary:
                cost = head[0] + window_size + forced_penalty
                position = head[1] + window_size
                candidates.popleft()
            else:
                cost = head[0] + window_size + penalty
                position = boundary
            while candidates and candidates[-1][0] >= cost:
                candidates.pop()
            candidates.append((cost, position, head))

    cuts, node = [], candidates[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def _assign_shards(df: DataFrame, shard_bytes: int) -> tuple[int, Column]:
    """Return the shard count and a shard id column. Unlike ``repartitionByRange``, the bounds are deterministic."""
    sizes = store(df.select("rank", "tie", "size"), total=F.sum("size"))
    bytes_per_sample = (
        max(shard_bytes, (sizes.measures["total"] or 0) / MAX_SHARDS)
        / _SAMPLES_PER_SHARD
    )
    sample = (
        sizes.table.filter(
            deterministic_uniform("rank", "tie") * bytes_per_sample < col("size")
        )
        .select("rank", "tie")
        .distinct()
        .toArrow()
    )
    range_bounds = np.sort(_sort_keys(*sample.columns))[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ].copy()

    @arrow_udf("int")
    def get_shard_id(rank: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(range_bounds, _sort_keys(rank, tiebreaker), "right"),
            pa.int32(),
        )

    return len(range_bounds) + 1, get_shard_id("rank", "tie")


def _sort_keys(rank: pa.Array, tiebreaker: pa.Array) -> np.ndarray:
    return np.rec.fromarrays([rank.to_numpy(), tiebreaker.to_numpy()])


class _Packer:
    def __init__(self, tokenizer_definition: str, rule: PackingConfig):
        self._encoder = ByteBpe(tokenizer_definition)
        self._rule = rule
        self._ends_line, self._ends_in_stop, self._begins_with_space = (
            np.array([bool(pattern.search(token)) for token in self._encoder.tokens])
            for pattern in map(
                re.compile, [r"[\n。！？]\Z", r"""[.!?…]["')\]”]*\Z""", r"\A\s"]
            )
        )

    def pieces(self, chunk: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        ids, doc_bounds = self._encoder.encode(chunk["text"])
        ids, doc_bounds = np.insert(
            ids, doc_bounds[1:], self._rule.end_id
        ), doc_bounds + np.arange(len(doc_bounds))
        cuts = np.array(self._cuts(ids, doc_bounds))

        piece_bounds = np.union1d(cuts, doc_bounds)
        starts = piece_bounds[:-1]
        doc_index, sequence_index = (
            np.searchsorted(bounds, starts, "right") - 1
            for bounds in (doc_bounds, cuts)
        )
        buffers = [None, pa.py_buffer(4 * piece_bounds), pa.py_buffer(ids)]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_index),
                "start": starts - doc_bounds[doc_index],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_index],
                "sequence_id": first_sequence_id + sequence_index,
                "offset": starts - cuts[sequence_index],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(starts), buffers
                ).cast(pa.binary()),
            }
        )

    def _cuts(self, ids: np.ndarray, doc_bounds: np.ndarray) -> list[int]:
        is_boundary = self._ends_line[ids]
        terminators = np.flatnonzero(self._ends_in_stop[ids[:-1]])
        is_boundary[terminators[self._begins_with_space[ids[terminators + 1]]]] = True
        is_boundary[doc_bounds[1:] - 2] = (
            False  # Keep the end-of-document token with the last sentence.
        )
        is_boundary[doc_bounds[1:] - 1] = True
        positions = np.flatnonzero(is_boundary) + 1
        penalties = np.full(len(positions), self._rule.split_document_penalty)
        penalties[np.searchsorted(positions, doc_bounds[1:])] = 0
        boundaries = zip(positions.tolist(), penalties.tolist())
        return find_optimal_cuts(
            boundaries, self._rule.sequence_tokens, self._rule.split_sentence_penalty
        )
