"""Exact Hamming-distance self-join of 64-bit fingerprints using a table of distances to fixed pivots.

By the triangle inequality, fingerprints within ``k`` bits have distances to any pivot that differ by at most ``k``.
Pairs that exceed this bound for any pivot are pruned, and the remaining candidates are verified by exact distance.

The same table provides the blocking keys. Each step from one pivot to the next flips two more bits, so the distance
delta at a step depends only on those two bits, and ``k`` differing bits affect at most ``k`` steps. Steps are assigned
to groups round-robin. For each way to mask ``k`` groups, the deltas at the unmasked steps form a cell key, so two
fingerprints within ``k`` bits share at least one cell. Skewed cells are split further on their masked steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bankweave.llm.tasks import deterministic_uniform
from bankweave.operators.fields import union_sources
from bankweave.operators.graph import compute_local_components
from bankweave.operators.joins import join_lookup
from bankweave.workspace import materialize, store

STEPS = 32
PIVOTS = np.array([(1 << 2 * step) - 1 for step in range(STEPS + 1)], np.uint64)
MAX_CELL_ROWS = 2_048

# A cell key uses two bits per step: 0, 1 or 2 encodes the distance delta, and 3 marks a masked step.
_STEP_LOW_BITS_MASK = 0x5555555555555555
_STEP_COLLISION_PROBABILITY = 3 / 8
_TARGET_COLLISIONS_PER_CELL = 32
_SAMPLES_PER_FULL_CELL = 64


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    row_count: int,
    max_distance: int,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs. Each task emits only a spanning
    forest of the pairs it finds, so a large cluster of near duplicates produces few edges.
    """
    if not 0 <= max_distance <= STEPS - 2:
        raise ValueError(f"the distance must be from 0 to {STEPS - 2} bits")
    members = _split_cells(
        fingerprints.withColumn("cell", lit(-1).cast("long")),
        _choose_group_count(row_count, max_distance),
        max_distance,
    )
    unskewed_dfs = []
    while (
        skewed_cells := store(_find_skewed_cells(members, max_distance, max_cell_rows))
    ).row_count:
        unskewed_dfs.append(join_lookup(members, skewed_cells, ["cell"], "left_anti"))
        skewed_members = join_lookup(members, skewed_cells, ["cell"], "left_semi")
        members = materialize(
            _split_cells(skewed_members, max_distance + 1, max_distance).distinct()
        )
    partitioned_df = (
        union_sources(*unskewed_dfs, members)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )
    return partitioned_df.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "a long, b long"
    ).distinct()


def _choose_group_count(row_count: int, max_distance: int) -> int:
    """Return the smallest group count that keeps the expected random collisions per cell within the target."""
    for group_count in range(max_distance + 2, STEPS):
        if (
            row_count
            * _STEP_COLLISION_PROBABILITY ** (STEPS * (1 - max_distance / group_count))
            <= _TARGET_COLLISIONS_PER_CELL
        ):
            return group_count
    return STEPS


def _find_skewed_cells(
    members: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return the oversized cells to split. Sizes are estimated from a sample, since they only affect performance."""
    sample_rate = min(1, _SAMPLES_PER_FULL_CELL / max_cell_rows)
    sample_counts = (
        members.filter(deterministic_uniform("fingerprint") <= sample_rate)
        .groupBy("cell")
        .count()
    )
    masked_step_count = expr(
        f"bit_count(cell & shiftright(cell, 1) & {_STEP_LOW_BITS_MASK})"
    )
    return sample_counts.filter(
        (col("count") > sample_rate * max_cell_rows)
        & (masked_step_count > max_distance)
    ).select("cell")


def _split_cells(members: DataFrame, group_count: int, max_distance: int) -> DataFrame:
    def assign_subcells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.arange(0, 64, 2, dtype=np.uint64)
        for batch in batches:
            cells = batch["cell"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            deltas = (
                (np.diff(compute_pivot_distances(fingerprints)) // 2 + 1).astype(
                    np.uint64
                )
                << shifts
            ).sum(axis=1)
            mask_patterns = cells & (cells >> 1) & _STEP_LOW_BITS_MASK
            for pattern in np.unique(mask_patterns).tolist():
                step_masks = [
                    3 << shift for shift in range(0, 64, 2) if pattern >> shift & 1
                ]
                group_masks = [
                    sum(step_masks[group::group_count]) for group in range(group_count)
                ]
                subcell_masks = np.array(
                    [sum(masks) for masks in combinations(group_masks, max_distance)],
                    np.uint64,
                )
                has_pattern = mask_patterns == pattern
                subcells = (
                    (deltas[has_pattern, None] | subcell_masks).ravel().view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "cell": subcells,
                        "fingerprint": np.repeat(
                            fingerprints[has_pattern], len(subcell_masks)
                        ),
                    }
                )

    return members.mapInArrow(assign_subcells, "cell long, fingerprint long")


def _link_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for rows sorted by cell. Each batch's last cell is buffered, as it may span batches."""
    pending_rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_rows, pending_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield _spanning_forest(*complete_rows, max_distance)
    yield _spanning_forest(*pending_rows, max_distance)


def _spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs within each cell.

    Cells are swept in order of distance to the first pivot, so the search for a fingerprint's neighbours stops once
    that distance differs by more than ``max_distance``.
    """
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    pivot_distances = compute_pivot_distances(nodes)
    order = np.lexsort([pivot_distances[node_ids, 0], cells])
    cells, node_ids = cells[order], node_ids[order]
    sweep_keys = pivot_distances[node_ids, 0]

    edges, active = [], np.arange(len(cells))
    for offset in count(1):
        active = active[active + offset < len(cells)]
        neighbours = active + offset
        active = active[
            (cells[neighbours] == cells[active])
            & (sweep_keys[neighbours] - sweep_keys[active] <= max_distance)
        ]
        pairs = node_ids[np.stack([active, active + offset])]
        candidates = pairs[
            :,
            np.abs(pivot_distances[pairs[0]] - pivot_distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        distances = np.bitwise_count(
            (nodes[candidates[0]] ^ nodes[candidates[1]]).view(np.uint64)
        )
        edges.append(candidates[:, distances <= max_distance])
        if not len(active):
            break
    roots = nodes[compute_local_components(np.hstack(edges), len(nodes))]
    return pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})
