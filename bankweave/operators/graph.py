"""Connected components, shortest paths and greedy matching on edge lists.

The number of edges per task is capped by an enforced limit. Paths and matchings never span components, so components
within the limit are distributed across the cluster and each is solved in a single task, regardless of path length.
Larger components require distributed iterations, each of which is materialized to shared storage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    greatest,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from bankweave.operators.fields import union_sources
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import best_per_key, build_window
from bankweave.operators.skew import find_hot_keys, key_hash
from bankweave.shipping import register_pickle_by_value
from bankweave.workspace import MaterializedResult, materialize, store

register_pickle_by_value(__name__)

EDGES_PER_TASK_SETTING = "spark.bankweave.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for an edge list of two string columns. Component IDs are member nodes.

    Each task contracts its local edges, each node is assigned to its lowest-ranked root, and the roots form the next,
    smaller graph. Ranks are rehashed in every iteration, so even long paths shrink by a constant factor
    (Bögeholz et al., "In-database connected component analysis", ICDE 2020).
    """
    max_edges = _get_edges_per_task(edges.sparkSession)
    graph = store(edges.toDF("a", "b").dropna())
    label_dfs = []
    while graph.row_count > max_edges:
        # A node has at most one root per task, which bounds the window partition size.
        rank_window = build_window(["node"], ["rank", "root"])
        roots = materialize(
            _contract_edges(
                _repartition_by_endpoint(graph, max_edges), seed=len(label_dfs)
            )
            .withColumns(
                {
                    "label": first("root").over(rank_window),
                    "first": row_number().over(rank_window) == 1,
                }
            )
            .drop("rank")
        )
        label_dfs.append(roots.filter("first").select("node", "label"))
        merged_roots = (
            roots.filter("node = root AND root <> label")
            .selectExpr("root", "label AS root_label")
            .distinct()
        )
        endpoints = col("label"), coalesce("root_label", "root")
        root_edges = join_lookup(roots, merged_roots, ["root"], "left").filter(
            endpoints[0] != endpoints[1]
        )
        graph = store(
            root_edges.select(
                least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
            ).distinct()
        )

    components = materialize(
        _contract_edges(graph.table.coalesce(1), seed=0).selectExpr(
            "node", "root AS component"
        )
    )
    for label_df in reversed(label_dfs):
        joined = join_lookup(
            label_df, components.toDF("label", "component"), ["label"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "label").alias("component")
        )
    return components


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``seeds(node, label)`` along ``edges(source, target)``, with no depth limit.

    Returns ``node``, ``hops`` and ``label`` for each reachable node. Seeds have 0 hops, and every other node takes the
    smallest label among its neighbours that are one hop closer to a seed. Nodes and labels are strings.
    """
    frontiers = [store(seeds.toDF("node", "label"))]
    graph = _get_remaining_edges(
        materialize(edges.toDF("source", "target")), frontiers[0]
    )
    # Seeds are already labelled, so they do not need to connect their neighbours into one component.
    small_components, large_components = _split_by_component_size(
        graph, when(col("label").isNull(), col("source")), col("target")
    )
    while (
        large_components
        and not (frontier_edges := large_components.table.dropna()).isEmpty()
    ):
        frontiers.append(
            store(
                frontier_edges.groupBy(col("target").alias("node")).agg(
                    F.min("label").alias("label")
                )
            )
        )
        large_components = _get_remaining_edges(
            large_components.table.filter(col("label").isNull()).drop("label"),
            frontiers[-1],
        )
    return union_sources(
        small_components.mapInArrow(
            _run_local_bfs, "node string, hops int, label string"
        ),
        *(
            frontier.table.select("node", lit(hops), "label")
            for hops, frontier in enumerate(frontiers)
        ),
    )


def greedy_matching(pairs: DataFrame) -> DataFrame:
    """Select a greedy one-to-one matching from distinct ``(left, right, score)`` pairs, by descending score, then name.

    A pair is selected if both its endpoints are still unmatched. Mutual best matches are always selected, so each
    iteration over a large component accepts all of them at once and drops the pairs that share an endpoint with them.
    """
    graph = store(pairs.toDF("left", "right", "score"))
    matched_dfs = []
    while True:
        small_components, large_components = _split_by_component_size(
            graph, col("left"), col("right")
        )
        sorted_pairs = small_components.sortWithinPartitions(
            desc("score"), "left", "right"
        )
        matched_dfs.append(
            sorted_pairs.mapInArrow(_run_local_greedy_matching, sorted_pairs.schema)
        )
        if not large_components:
            return union_sources(*matched_dfs).toDF(*pairs.columns)
        best_per_left = best_per_key(
            large_components.table, ["left"], "score", ["right"]
        )
        best_per_right = best_per_key(
            large_components.table, ["right"], "score", ["left"]
        )
        mutual_best = store(
            best_per_left.join(best_per_right, ["left", "right"], "left_semi")
        )
        matched_dfs.append(mutual_best.table)
        unmatched = join_lookup(
            join_lookup(large_components.table, mutual_best, ["left"], "left_anti"),
            mutual_best,
            ["right"],
            "left_anti",
        )
        graph = store(unmatched.select("left", "right", "score"))


def compute_local_components(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Map each task-local node index to the lowest index in its component. Each column of ``edges`` is one edge."""
    roots = np.arange(node_count)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _repartition_by_endpoint(graph: MaterializedResult, max_edges: int) -> DataFrame:
    """Co-locate edges by endpoint ``b`` so they contract in one iteration. Hot keys are further split by ``a``."""
    is_hot = key_hash(["b"]).isin(list(find_hot_keys(graph.table, ["b"])))
    return graph.table.repartition(
        -(-graph.row_count // max_edges), "b", when(is_hot, col("a"))
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked.mapInArrow(_find_local_roots, "node string, root string, rank long")


def _split_by_component_size(
    graph: MaterializedResult, source: Column, target: Column
) -> tuple[DataFrame, MaterializedResult | None]:
    """Return the edges of components within the size limit, partitioned by component, and any remaining edges."""
    max_edges = _get_edges_per_task(graph.table.sparkSession)
    columns = graph.table.columns
    if graph.row_count <= max_edges:
        return graph.table.coalesce(1), None
    components = connected_components(
        graph.table.select(coalesce(source, target), target)
    )
    component_edges = materialize(
        join_lookup(graph.table.withColumn("node", target), components, ["node"])
    )
    oversized = store(
        component_edges.groupBy("component").count().filter(col("count") > max_edges)
    )
    small_components, large_components = (
        join_lookup(component_edges, oversized, ["component"], how)
        for how in ("left_anti", "left_semi")
    )
    repartitioned = small_components.repartition(
        -(-graph.row_count // max_edges), "component"
    ).select(columns)
    return repartitioned, (
        store(large_components.select(columns)) if oversized.row_count else None
    )


def _get_remaining_edges(
    edges: DataFrame, frontier: MaterializedResult
) -> MaterializedResult:
    """Drop edges into the frontier and add the frontier's ``label`` to its outgoing edges."""
    remaining = join_lookup(
        edges.withColumn("node", col("target")), frontier, ["node"], "left_anti"
    )
    labelled = join_lookup(
        remaining.withColumn("node", col("source")), frontier, ["node"], "left"
    )
    return store(labelled.select("source", "target", "label"))


def _get_edges_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK)))


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the lowest-ranked node in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    encoded_edges = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    roots = compute_local_components(encoded_edges, len(ranks))
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.RecordBatch.from_pydict(
        {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
    )


def _run_local_bfs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the breadth-first search within a partition. An edge has a label if its source is on the frontier."""
    adjacency, candidates = defaultdict(list), []
    for batch in batches:
        for source, target, label in zip(*batch.to_pydict().values()):
            if label is None:
                adjacency[source].append(target)
            else:
                candidates.append((label, target))
    hops, visited = 0, set()
    while frontier := {
        node: label
        for label, node in sorted(candidates, reverse=True)
        if node not in visited
    }:
        hops += 1
        visited.update(frontier)
        hop_counts = pa.array([hops] * len(frontier), pa.int32())
        yield pa.RecordBatch.from_pydict(
            {
                "node": list(frontier),
                "hops": hop_counts,
                "label": list(frontier.values()),
            }
        )
        candidates = [
            (label, target)
            for node, label in frontier.items()
            for target in adjacency[node]
        ]


def _run_local_greedy_matching(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matched_left, matched_right = set(), set()
    for batch in batches:
        keep_mask = []
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            keep_mask.append(left not in matched_left and right not in matched_right)
            if keep_mask[-1]:
                matched_left.add(left)
                matched_right.add(right)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
