"""Task-level routines for size-partitioned MinHash containment search of items in documents.

A short item and a long document have a tiny Jaccard similarity even when one contains the other, so a single MinHash
index cannot serve all sizes. As in LSH Ensemble (Zhu et al., VLDB 2016), items are partitioned by size and the
containment threshold is converted to a signature length for that size. Documents are MinHashed in blocks as long as a
partition's largest items. For a single hash function, an item with ``q`` shingles, ``s`` of which occur in a document,
collides with some block of ``u`` shingles with probability at least ``s / (q + u - 1)``, regardless of the document's
length or where in it the shingles occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankweave.llm.arrays import (
    lengths_to_bounds,
    mix64,
    bounds_to_segment_ids,
    permutation_multipliers,
    concat_ranges,
)
from bankweave.llm.texts import TERM_BYTES, shingles, extract_terms

# Maps (shingle width, block size) to signature length.
Partitions = Mapping[tuple[int, int], int]

_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if TERM_BYTES[byte] else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if at least a ``threshold`` fraction of the item's distinct shingles occur in it.

    Matching ignores case and ASCII punctuation. An item shorter than one shingle is matched as a single phrase. The
    false negative probability is at most ``miss_rate``, and there are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"invalid {self}")

    def signature_length(self, shingle_count: int, block_size: int) -> int:
        collision_prob = max(ceil(self.threshold * shingle_count - 1e-9), 1) / (
            shingle_count + block_size - 1
        )
        return (
            1
            if collision_prob == 1
            else ceil(log(self.miss_rate) / log(1 - collision_prob))
        )


class MinHashSignature(NamedTuple):
    """An item's size partition and its MinHash values, remixed to be uniformly distributed."""

    width: int
    block: int
    minima: np.ndarray


def compute_item_signatures(
    items: pa.Array, rule: ContainmentRule
) -> Iterator[MinHashSignature]:
    """Yield the MinHash signature of each item, which is empty for an item with no words.

    The block size is the item's distinct shingle count, rounded up to a power of two.
    """
    batch, terms = extract_terms(items)
    word_hashes = batch.hashes(terms)
    for start, end in pairwise(terms.bounds.tolist()):
        if start == end:
            yield MinHashSignature(0, 0, word_hashes[:0])
            continue
        width = min(end - start, rule.shingle_words)
        item_shingles = np.unique(
            shingles(word_hashes[start:end], np.array([0, end - start]), width)[0]
        )
        block_size = 1 << (len(item_shingles) - 1).bit_length()
        multipliers = permutation_multipliers(
            rule.signature_length(len(item_shingles), block_size)
        )
        yield MinHashSignature(
            width, block_size, mix64((item_shingles[:, None] * multipliers).min(axis=0))
        )


def compute_block_minhashes(
    texts: pa.Array,
    partitions: Partitions,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> list[set[int]]:
    """Return each text's block MinHash values across all partitions, filtered by ``predicate``."""
    batch, terms = extract_terms(texts)
    get_shingles = cache(partial(shingles, batch.hashes(terms), terms.bounds))
    minhashes_by_text = [set() for _ in range(len(texts))]
    for (width, block_size), signature_length in partitions.items():
        hashes, bounds = get_shingles(width)
        block_counts = -(-np.diff(bounds) // block_size)
        starts = concat_ranges(bounds[:-1], block_counts, block_size)
        text_indices = bounds_to_segment_ids(lengths_to_bounds(block_counts))
        for multiplier in permutation_multipliers(signature_length):
            minhashes = mix64(np.minimum.reduceat(hashes * multiplier, starts))
            mask = predicate(minhashes)
            for text_index, minhash in zip(
                text_indices[mask].tolist(), minhashes[mask].tolist()
            ):
                minhashes_by_text[text_index].add(minhash)
    return minhashes_by_text


def count_shingle_overlaps(
    text: pa.Scalar, items: Iterable[pa.Scalar], rule: ContainmentRule
) -> Iterator[tuple[int, int]]:
    """Yield each item's distinct shingle count and how many of those occur in the text, comparing words, not hashes."""
    get_text_shingles = cache(partial(_shingle_set, _words(text)))
    for words in map(_words, items):
        width = min(len(words), rule.shingle_words)
        item_shingles = _shingle_set(words, width)
        yield len(item_shingles), len(item_shingles & get_text_shingles(width))


def _words(text: pa.Scalar) -> list[bytes]:
    return (
        pc.utf8_lower(text)
        .as_buffer()
        .to_pybytes()
        .translate(_SEPARATOR_TO_SPACE_TABLE)
        .split()
    )


def _shingle_set(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))
