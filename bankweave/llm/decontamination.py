"""Find benchmark items in documents: MinHash collisions generate candidate pairs, and shingle overlap verifies them.

The strategy depends on the estimated size of the benchmark index. A small index is broadcast, so the documents are
never shuffled. Otherwise the signatures stay in a DataFrame and are joined to the document MinHash values that pass a
Bloom filter. Both strategies generate the same candidate pairs and scan the corpus a fixed number of times.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, size, struct, xxhash64

from bankweave.llm.arrays import (
    HashIndex,
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
)
from bankweave.llm.bloom import BloomFilter
from bankweave.llm.containment import (
    ContainmentRule,
    compute_block_minhashes,
    count_shingle_overlaps,
    compute_item_signatures,
)
from bankweave.llm.tasks import (
    WorkerCache,
    document_key,
    apply_text_udf,
    to_valid_text,
    row_as_struct,
)
from bankweave.operators.joins import join_lookup
from bankweave.workspace import MaterializedResult, materialize, store

BROADCAST_THRESHOLD_BYTES = 8 << 20

_BYTES_PER_SIGNATURE = 400
_OVERLAP_TYPE = pa.struct({"item_shingles": pa.int64(), "shared_shingles": pa.int64()})
_MATCH_TYPE = pa.struct([("item_id", pa.int64()), *_OVERLAP_TYPE])
_SIGNATURE_TYPE = pa.struct(
    {"width": pa.int64(), "block": pa.int64(), "minima": pa.list_(pa.int64())}
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a distinct ``items(item_id, text)`` row that it contains.

    The output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``. Texts
    are searched in full. Texts that are null or have no words match nothing, null ids are passed through, and other
    columns are ignored. The result is empty if either input is. ``broadcast_bytes`` only affects the execution strategy.
    """
    unique_items = _deduplicate_items(items)
    if _estimate_index_bytes(unique_items) <= broadcast_bytes:
        matches = docs.select(
            "doc_id", inline(_match_by_broadcast(unique_items.table, rule))
        )
    else:
        matches = _match_by_join(docs, unique_items.table, rule).drop("key")
    return matches.withColumn("containment", _containment_ratio())


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    unique_items = _deduplicate_items(items)
    if _estimate_index_bytes(unique_items) <= broadcast_bytes:
        return docs.filter(size(_match_by_broadcast(unique_items.table, rule)) == 0)
    contaminated_keys = (
        _match_by_join(docs, unique_items.table, rule).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), row_as_struct(docs))
    return join_lookup(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _deduplicate_items(items: DataFrame) -> MaterializedResult:
    return store(
        items.select(
            col("item_id").cast("long"), to_valid_text("text").alias("item")
        ).distinct()
    )


def _estimate_index_bytes(items: MaterializedResult) -> int:
    return items.byte_count + _BYTES_PER_SIGNATURE * items.row_count


def _containment_ratio() -> Column:
    return col("shared_shingles") / col("item_shingles")


def _match_by_broadcast(items: DataFrame, rule: ContainmentRule) -> Column:
    index = WorkerCache(items.sparkSession, _ItemIndex, items.toArrow(), rule)
    return_type = (
        "array<struct<item_id: long, item_shingles: long, shared_shingles: long>>"
    )
    return apply_text_udf(lambda texts: index.get().search(texts), return_type, "text")


class _ItemIndex:
    """An inverted index from MinHash value to benchmark items."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._texts = items["item"].combine_chunks()
        signatures = list(compute_item_signatures(self._texts, rule))
        sorted_by_length = sorted(
            (len(minhashes), width, block_size)
            for width, block_size, minhashes in signatures
            if width
        )
        self._partitions = {
            (width, block_size): length
            for length, width, block_size in sorted_by_length
        }

        all_minhashes = np.concatenate(
            [np.empty(0, np.uint64), *(signature.minima for signature in signatures)]
        )
        unique_minhashes, self._holder_counts = np.unique(
            all_minhashes, return_counts=True
        )
        self._minima, self._first_holders = HashIndex(
            unique_minhashes
        ), lengths_to_bounds(self._holder_counts)
        self._holders = bounds_to_segment_ids(
            lengths_to_bounds([len(signature.minima) for signature in signatures])
        )[np.argsort(all_minhashes)]

    def search(self, texts: pa.Array) -> pa.Array:
        collisions = compute_block_minhashes(
            texts,
            self._partitions,
            lambda minhashes: self._minima.find(minhashes) != self._minima.missing,
        )
        matches = [
            self._verified(texts[i], minhashes) if minhashes else []
            for i, minhashes in enumerate(collisions)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _verified(
        self, text: pa.Scalar, minhashes: set[int]
    ) -> list[tuple[int, int, int]]:
        positions = self._minima.find(np.fromiter(minhashes, np.uint64))
        candidates = np.unique(
            self._holders[
                concat_ranges(
                    self._first_holders[positions], self._holder_counts[positions]
                )
            ]
        )
        overlaps = zip(
            candidates.tolist(),
            count_shingle_overlaps(text, self._texts.take(candidates), self._rule),
        )
        return [
            (self._ids[i], total, shared)
            for i, (total, shared) in overlaps
            if shared / total >= self._rule.threshold
        ]


def _match_by_join(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the matches with their document ``key``. Only candidate documents are joined to the item texts."""
    items = items.withColumn(
        "item_key", struct("item_id", xxhash64("item").alias("text_hash"))
    )
    texts = docs.select(document_key().alias("key"), "doc_id", "text")
    candidate_pairs = materialize(_generate_candidate_pairs(texts, items, rule))
    candidate_docs = materialize(
        join_lookup(
            texts, candidate_pairs.select("key").distinct(), ["key"], "left_semi"
        )
    )
    joined_df = join_lookup(
        candidate_docs, join_lookup(candidate_pairs, items, ["item_key"]), ["key"]
    )
    overlap = apply_text_udf(
        partial(_count_overlaps, rule=rule),
        "struct<item_shingles: long, shared_shingles: long>",
        "text",
        col("item"),
    )
    return joined_df.select("key", "doc_id", "item_id", inline(array(overlap))).filter(
        _containment_ratio() >= rule.threshold
    )


def _generate_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    def compute_signatures(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                (width, block_size, minhashes.view(np.int64))
                for width, block_size, minhashes in compute_item_signatures(batch, rule)
            ],
            _SIGNATURE_TYPE,
        )

    signature = apply_text_udf(
        compute_signatures,
        "struct<width: long, block: long, minima: array<long>>",
        "item",
    )
    signatures = materialize(
        items.select("item_key", inline(array(signature))).filter("width > 0")
    )
    signature_lengths = signatures.groupBy("width", "block").agg(F.max(size("minima")))
    partitions = {
        (width, block_size): length
        for width, block_size, length in signature_lengths.collect()
    }
    postings = store(signatures.select(explode("minima").alias("minimum"), "item_key"))
    bloom = BloomFilter(postings.table.select("minimum"), postings.row_count)
    cached_bloom = WorkerCache(texts.sparkSession, lambda: bloom)

    def compute_candidate_minhashes(batch: pa.Array) -> pa.Array:
        minhashes = compute_block_minhashes(
            batch, partitions, cached_bloom.get().may_hold
        )
        return pa.array(minhashes, pa.list_(pa.uint64())).view(pa.list_(pa.int64()))

    probes = materialize(
        texts.select(
            "key",
            explode(
                apply_text_udf(compute_candidate_minhashes, "array<long>", "text")
            ).alias("minimum"),
        )
    )
    return (
        join_lookup(probes, postings, ["minimum"]).select("key", "item_key").distinct()
    )


def _count_overlaps(
    texts: pa.Array, items: pa.Array, rule: ContainmentRule
) -> pa.Array:
    """Count shingle overlaps per row. The join emits a document's rows consecutively, so it is usually shingled once."""
    grouped_by_text = groupby(zip(texts, items), itemgetter(0))
    overlaps = [
        overlap
        for text, rows in grouped_by_text
        for overlap in count_shingle_overlaps(text, map(itemgetter(1), rows), rule)
    ]
    return pa.array(overlaps, _OVERLAP_TYPE)
