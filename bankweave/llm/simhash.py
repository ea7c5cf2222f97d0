"""Group and remove near-duplicate documents using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, to_json
from xxhash import xxh64_intdigest

from bankweave.functions.columns import ColumnLike
from bankweave.llm.arrays import lengths_to_bounds, concat_ranges
from bankweave.llm.pivots import MAX_CELL_ROWS, find_spanning_edges
from bankweave.llm.tasks import document_key, apply_text_udf, row_as_struct
from bankweave.llm.texts import WORD_BYTES, TextBatch
from bankweave.operators.graph import connected_components
from bankweave.operators.joins import join_lookup
from bankweave.workspace import materialize, store

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: ColumnLike, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words are split on ASCII
    whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    connected component, or null if all of its ids are null. Null and empty texts share fingerprint zero, and long texts
    are not truncated. Other columns are ignored, and empty input produces empty output. ``cell_rows`` only affects
    performance.
    """
    fingerprints_df = _fingerprint_documents(docs, shingle_words)
    joined_df = join_lookup(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance, cell_rows),
        ["fingerprint"],
        "left",
    )
    return joined_df.select(
        "key.doc_id",
        "fingerprint",
        coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group in ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash, then by the other columns.
    """
    fingerprints_df = _fingerprint_documents(docs, shingle_words)
    members_df = join_lookup(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance, cell_rows),
        ["fingerprint"],
    )
    key_counts_df = members_df.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = store(
        key_counts_df.filter("NOT leads OR count > 1"), tied=count_if("leads")
    )

    keyed_df = docs.select(document_key().alias("key"), row_as_struct(docs))
    deduplicated_df = join_lookup(
        keyed_df, duplicate_keys, ["key"], "left_anti", keys_as_in=fingerprints_df
    )
    if duplicate_keys.measures["tied"]:
        tied_df = join_lookup(
            keyed_df,
            duplicate_keys.table.filter("leads"),
            ["key"],
            "left_semi",
            keys_as_in=fingerprints_df,
        )
        deduplicated_df = deduplicated_df.union(
            tied_df.groupBy("key").agg(min_by("row", to_json("row")))
        )
    return deduplicated_df.select("row.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's smallest document key (``leader``)."""
    distinct_fingerprints = store(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
    )
    edges_df = find_spanning_edges(
        distinct_fingerprints.table.select("fingerprint"),
        distinct_fingerprints.row_count,
        max_distance,
        cell_rows,
    )
    components_df = connected_components(edges_df.selectExpr("string(a)", "string(b)"))
    component_lookup_df = components_df.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS component"
    )
    members_df = materialize(
        distinct_fingerprints.table.join(component_lookup_df, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return join_lookup(members_df, representatives_df, ["component"]).select(
        "fingerprint", "leader"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    batch = TextBatch(pc.ascii_lower(texts))
    words = batch.runs(WORD_BYTES)
    word_mask = batch.mask(WORD_BYTES)
    normalized = np.where(word_mask, batch.data, ord(" "))[
        word_mask | np.roll(word_mask, 1)
    ].tobytes()
    word_offsets = lengths_to_bounds(words.ends - words.starts + 1)

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        word_offsets[
            first_words + np.repeat(np.minimum(word_counts, width), shingle_counts)
        ]
        - 1
    )
    byte_ranges = zip(word_offsets[first_words].tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in byte_ranges],
        np.uint64,
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        fingerprints[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None]
        )
    return pa.array(fingerprints.view(np.int64).ravel())
