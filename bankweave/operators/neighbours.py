"""Sorted-neighbourhood lower bounds on each name's best score, used to prune most pairs from an exact search.

Spellings of the same name usually share a prefix or suffix, so they are adjacent when sorted by name or by reversed
name. The best match scores at least as high as such a neighbour. A loose bound affects performance, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, reverse, when

from bankweave.functions.similarity import score_batch
from bankweave.shipping import register_pickle_by_value
from bankweave.workspace import choose_partition_count

register_pickle_by_value(__name__)


def compute_score_lower_bounds(
    names: DataFrame, name_count: int, threshold: float
) -> DataFrame:
    """Return each distinct ``name`` that is not ``indexed``, with a lower bound on its score as ``floor``.

    The bound is the greater of the threshold and the name's best score against an indexed neighbour.
    """

    def add_lower_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower_bounds = _score_neighbours(
                batch["name"],
                batch["indexed"].to_numpy(zero_copy_only=False),
                threshold,
            )
            yield batch.select(["name", "backwards"]).append_column(
                "floor", lower_bounds
            ).filter(pc.invert(batch["indexed"]))

    num_partitions = choose_partition_count(
        names.sparkSession, name_count, fewest_rows=2_500, most_rows=25_000
    )
    sort_key = when(col("backwards"), reverse("name")).otherwise(col("name"))
    return (
        names.select("name", "indexed", explode(lit([False, True])).alias("backwards"))
        .repartitionByRange(num_partitions, sort_key)
        # Project the sort key so it is evaluated once per row rather than once per comparison.
        .withColumn("spelling", sort_key)
        .sortWithinPartitions("spelling")
        .drop("spelling")
        .mapInArrow(add_lower_bounds, "name string, backwards boolean, floor double")
        .filter(~col("backwards") | (col("floor") > threshold))
        .groupBy("name")
        .agg(F.max("floor").alias("floor"))
    )


def _score_neighbours(
    names: pa.Array, is_indexed: np.ndarray, threshold: float
) -> pa.Array:
    """Score each probe against the previous and next indexed names, skipping pairs that fail the length filter."""
    lower_bounds = np.full(len(names), float(threshold))
    lengths = pc.utf8_length(names).to_numpy().astype(np.int64)
    probes = np.flatnonzero(~is_indexed)
    candidates = np.flatnonzero(is_indexed)
    next_positions = np.searchsorted(candidates, probes)
    for positions in (next_positions - 1, next_positions) if len(candidates) else ():
        pairs = np.stack([probes, candidates.take(positions, mode="clip")])
        probe_idx, neighbour_idx = pairs[
            :,
            200 * lengths[pairs].min(axis=0)
            >= lower_bounds[probes] * lengths[pairs].sum(axis=0),
        ]
        lower_bounds[probe_idx] = np.maximum(
            lower_bounds[probe_idx],
            score_batch(names.take(probe_idx), names.take(neighbour_idx)),
        )
    return pa.array(lower_bounds)
