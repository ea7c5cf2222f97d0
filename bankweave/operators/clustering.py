"""Single-linkage clustering of names by similarity.

A common name can have thousands of similar spellings, which would produce a quadratic number of pairs. One edge per
spelling is enough to connect them. Each dense cluster is therefore linked through a few hub members, matched against
the remaining names as a group, and excluded from their self-join. The result is identical to all-pairs clustering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bankweave.functions.similarity import score_batch
from bankweave.operators.fields import union_sources
from bankweave.operators.graph import connected_components
from bankweave.operators.similarity_join import NameSearch, best_matches
from bankweave.workspace import materialize

DENSE_CLUSTER_SIZE = 300
MAX_HUBS = 32

# Shorter runs of similar names in the sample may occur by chance.
_MIN_RUN_LENGTH = 5


def cluster_names(names: DataFrame, threshold: float) -> DataFrame:
    """Return ``node`` and ``component`` for each name in a single-column DataFrame that is similar to another."""
    search = NameSearch(names.limit(0), names)
    edge_dfs = []
    while hubs := find_cluster_hubs(search, threshold):
        remaining = search.names.select("name")
        dense_cluster = materialize(
            best_matches(
                remaining, remaining.filter(col("name").isin(hubs)), threshold
            ).select("probe")
        )
        search = NameSearch(
            names.limit(0),
            remaining.join(dense_cluster.toDF("name"), "name", "left_anti"),
        )
        neighbours = best_matches(
            search.names.select("name"), dense_cluster, threshold
        ).select("probe")
        edge_dfs.append(
            dense_cluster.union(neighbours).withColumn("name", lit(hubs[0]))
        )
    edge_dfs.append(
        search.similar_pairs(search.names, threshold, within=True).drop("score")
    )
    return connected_components(union_sources(*edge_dfs))


def find_cluster_hubs(search: NameSearch, threshold: float) -> list[str]:
    """Return connected members of the largest dense cluster, detected as a run of similar names in the sorted sample."""
    sample = pa.array(sorted(search.sample), pa.string())
    if len(sample) < _MIN_RUN_LENGTH:
        return []
    split_points = (
        np.flatnonzero(score_batch(sample[:-1], sample[1:]).to_numpy() < threshold) + 1
    )
    longest_run = max(
        np.split(sample.to_numpy(zero_copy_only=False), split_points), key=len
    )
    hubs = longest_run[:: -(-len(longest_run) // MAX_HUBS)].tolist()
    match_counts = sum(
        score_batch(sample, pa.repeat(hub, len(sample))).to_numpy() >= threshold
        for hub in hubs
    )
    return (
        hubs
        if len(longest_run) >= _MIN_RUN_LENGTH
        and np.mean(match_counts > 0) * search.name_count >= DENSE_CLUSTER_SIZE
        else []
    )
