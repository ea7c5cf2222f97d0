from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bankweave.llm.pivots import compute_pivot_distances, find_spanning_edges
from bankweave.llm.queries import simhash_groups
from bankweave.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_near_pairs(distinct_fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def to_unsigned_rows(groups_df):
    return sorted(
        (
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in rows_of(groups_df)
        ),
        key=repr,
    )


def test_query_matches_brute_force(spark, corpus, tmp_path):
    rows = [row[:2] for row in corpus] + [
        (-1 - row.doc_id, f"{row.text} one more") for row in corpus[:100]
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(simhash_groups(spark, str(tmp_path)), expected)


def test_pivot_distances_give_hamming_lower_bound_and_prune_most_pairs():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 5_000), np.uint64)
    lower_bound = np.abs(
        compute_pivot_distances(left) - compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all() and (
        lower_bound <= 3
    ).mean() < 0.01


@pytest.mark.parametrize(
    "distance, cell_rows", [(3, 10_000), (3, 60), (0, 60), (6, 10_000)]
)
def test_spanning_edges_are_sparse_and_preserve_components_of_dense_clusters(
    spark, distance, cell_rows
):
    rng = Random(1)
    centers = [0, -1, rng.getrandbits(63)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(900)
    )
    fingerprints = {
        ((rng.choice(centers) ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows_of(
        find_spanning_edges(fingerprints_df, len(fingerprints), distance, cell_rows)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )
    assert len(edges) < 5 * len(fingerprints)


def test_skewed_groups_of_exact_and_near_duplicates(spark, low_limits):
    original = generate_text(5, 400)
    rows = list(
        enumerate(
            [original] * 40
            + [f"{original} {generate_text(n, 3)}" for n in range(40)]
            + [generate_text(6, 99)]
        )
    )
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert to_unsigned_rows(groups_df) == sorted(brute_force_groups(rows), key=repr)


def test_edge_case_rows(odd_docs):
    assert to_unsigned_rows(near_duplicate_groups(odd_docs)) == sorted(
        brute_force_groups(EDGE_CASE_ROWS), key=repr
    )


def test_keeps_exactly_one_unmodified_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = {
        row
        for row in rows_of(odd_docs)
        if row[0] not in (2, 3, 7) and row[:2] != (None, None)
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(deduplicated_df, expected)


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
