"""An exact similarity join for thresholds too low for signature keys to be selective.

Each side is hash-partitioned into bounded partitions, each collected into one row. A tile pairs one partition from
each side. A partition is written once and read by all its tiles. Within a tile, length and letter-count filters prune
most pairs and the rest are scored immediately, so neither copies of the names nor candidate pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod

from bankweave.functions.similarity import PairScorer
from bankweave.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PAIR_SCHEMA = "probe string, name string, score double"

# Probe indices and name indices within a tile, and their scores.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_LETTER_GROUPS = 8
_LETTERS_PER_GROUP = 4
_PROBES_PER_BLOCK = 16_384
_NAMES_PER_BLOCK = 512
_SUMS_PER_STEP = 131_072
_PAIRS_PER_STEP = 32_768


def partition_names(names: DataFrame, parts: int, value_col: str = "name") -> DataFrame:
    """Collect ``value_col`` into one ``names`` array per partition. The input has distinct names and their hash ``id``."""
    partitioned = names.select(
        pmod("id", lit(parts)).cast("int").alias("part"), value_col
    ).repartitionById(parts, "part")
    return (
        partitioned.groupBy("part")
        .agg(collect_list(value_col).alias("names"))
        .select("names")
    )


def tiled_pairs(
    probe_parts: DataFrame,
    name_parts: DataFrame,
    threshold: float,
    count: int | None = None,
) -> DataFrame:
    """Return every ``(probe, name, score)`` that reaches the threshold, or only each probe's top ``count`` per tile.

    Probes may be structs of ``name`` and ``floor``, a per-probe threshold. A higher one prunes more candidates.
    """

    def score_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, names in zip(batch["probes"], batch["names"]):
                yield from _score_tile(probes.values, names.values, threshold, count)

    # Based on its low row count, the planner would otherwise broadcast one entire side.
    tiles = probe_parts.toDF("probes").crossJoin(
        name_parts.hint("shuffle_replicate_nl")
    )
    return tiles.mapInArrow(score_tiles, PAIR_SCHEMA)


def _score_tile(
    probes: pa.Array, names: pa.Array, threshold: float, count: int | None
) -> Iterator[pa.RecordBatch]:
    texts, min_scores = _sort_by_length(probes, names, threshold)
    scorer = PairScorer(texts)

    def iter_matches() -> Iterator[_ScoredPairs]:
        for probe_idx, name_idx in _generate_candidates(scorer, min_scores):
            scores = scorer.scores(name_idx, probe_idx)
            if (is_match := scores >= min_scores[probe_idx]).any():
                yield probe_idx[is_match], name_idx[is_match], scores[is_match]

    for probe_idx, name_idx, scores in (
        iter_matches()
        if count is None
        else _top_pairs_per_probe(iter_matches(), pc.rank(texts).to_numpy(), count)
    ):
        yield pa.RecordBatch.from_pydict(
            {
                "probe": texts.take(probe_idx),
                "name": texts.take(name_idx),
                "score": scores,
            }
        )


def _sort_by_length(
    probes: pa.Array, names: pa.Array, threshold: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the probes followed by the names, each sorted by length, and the minimum score for each probe."""
    min_scores = np.full(len(probes), threshold)
    if isinstance(probes, pa.StructArray):
        probes, min_scores = probes.field("name"), probes.field("floor").to_numpy()
    probe_order, name_order = (
        pc.sort_indices(pc.utf8_length(side)).to_numpy() for side in (probes, names)
    )
    return (
        pa.concat_arrays([probes.take(probe_order), names.take(name_order)]),
        min_scores[probe_order],
    )


def _top_pairs_per_probe(
    matches: Iterable[_ScoredPairs], text_ranks: np.ndarray, count: int
) -> Iterator[_ScoredPairs]:
    """Yield each probe's top ``count`` pairs by highest score, then smallest name, pruning the rest incrementally."""

    def select_top_pairs(batches: list[_ScoredPairs]) -> _ScoredPairs:
        probe_idx, name_idx, scores = map(np.concatenate, zip(*batches))
        order = np.lexsort((text_ranks[name_idx], -scores, probe_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(probe_idx[order], probe_idx[order])
            < count
        ]
        return probe_idx[top_idx], name_idx[top_idx], scores[top_idx]

    buffer, remaining_capacity = [], _PAIRS_PER_STEP
    for pairs in matches:
        buffer.append(pairs)
        if (remaining_capacity := remaining_capacity - len(pairs[0])) < 0:
            buffer = [select_top_pairs(buffer)]
            remaining_capacity = _PAIRS_PER_STEP + len(buffer[0][0])
    if buffer:
        yield select_top_pairs(buffer)


def _generate_candidates(
    scorer: PairScorer, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs that share enough letters to reach the probe's minimum score.

    ``scorer`` holds the probes followed by the names, each sorted by length. All names in a block have the same length.
    """
    lengths = scorer.sizes
    probe_count = len(min_scores)
    length_starts = probe_count + np.flatnonzero(
        np.diff(lengths[probe_count:], prepend=0, append=0)
    )
    blocks = (
        block
        for run in pairwise(length_starts)
        for block in _iter_slices(*run, _NAMES_PER_BLOCK)
    )
    name_blocks = [
        (block.start, _count_letters_by_group(scorer, block)) for block in blocks
    ]

    for probe_block in _iter_slices(0, probe_count, _PROBES_PER_BLOCK):
        # Within a small letter group most probes have duplicate counts, so compare each distinct pattern only once.
        patterns, pattern_indices = zip(
            *map(_deduplicate_columns, _count_letters_by_group(scorer, probe_block))
        )
        for name_start, counts in name_blocks:
            min_overlap = np.ceil(
                (lengths[probe_block] + lengths[name_start])
                * (min_scores[probe_block] / 200)
                - 1e-6
            )
            eligible = np.flatnonzero(
                min_overlap <= np.minimum(lengths[probe_block], lengths[name_start])
            )
            if len(eligible):
                tables = list(map(_count_shared_letters, patterns, counts))
                row_indices = [idx[eligible] for idx in pattern_indices]
                for probe_idx, name_idx in _filter_by_overlap(
                    tables, row_indices, min_overlap[eligible].astype(counts.dtype)
                ):
                    yield probe_block.start + eligible[probe_idx], name_start + name_idx


def _count_letters_by_group(scorer: PairScorer, block: slice) -> np.ndarray:
    """Return ``[group, letter, text]`` counts, with both frequent and rare letters in every group."""
    counts = scorer.letter_counts(block, _LETTER_GROUPS * _LETTERS_PER_GROUP)
    return counts.reshape(_LETTERS_PER_GROUP, _LETTER_GROUPS, -1).swapaxes(0, 1)


def _deduplicate_columns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns and the inverse indices that map each input column to one of them."""
    packed = (
        np.ascontiguousarray(counts.T).view(f"V{len(counts) * counts.itemsize}").ravel()
    )
    _, unique_idx, inverse = np.unique(packed, return_index=True, return_inverse=True)
    return counts[:, unique_idx], inverse


def _count_shared_letters(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return ``[pattern, name]`` counts of shared letters in any order, an upper bound for any common subsequence."""
    return sum(
        np.minimum.outer(
            np.arange(int(name_counts.max()) + 1, dtype=name_counts.dtype), name_counts
        ).take(pattern_counts, axis=0, mode="clip")
        for pattern_counts, name_counts in zip(patterns, counts)
    )


def _filter_by_overlap(
    tables: list[np.ndarray], row_indices: list[np.ndarray], min_overlap: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum each probe's row across all tables and yield the probe and name indices that reach ``min_overlap``."""
    width = tables[0].shape[1]
    buffer = []
    buffered_count = 0
    for chunk in _iter_slices(0, len(min_overlap), _SUMS_PER_STEP // width):
        overlap = tables[0].take(row_indices[0][chunk], axis=0)
        for table, row_idx in zip(tables[1:], row_indices[1:]):
            overlap += table.take(row_idx[chunk], axis=0)
        eligible = np.flatnonzero(overlap.max(axis=1) >= min_overlap[chunk])
        probe_idx, name_idx = np.divmod(
            np.flatnonzero(overlap[eligible] >= min_overlap[chunk][eligible, None]),
            width,
        )
        buffer.append((chunk.start + eligible[probe_idx], name_idx))
        buffered_count += len(name_idx)
        if (
            buffered_count >= _PAIRS_PER_STEP
            or buffered_count
            and chunk.stop == len(min_overlap)
        ):
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, buffered_count = [], 0


def _iter_slices(start: int, stop: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )
