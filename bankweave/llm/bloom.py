"""A size-capped Bloom filter over uniformly distributed hashes, used to drop most unmatched rows before a join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

# Caps the filter at 2 ** 22 words (32 MiB). Beyond about 16 million hashes, the false positive rate simply rises.
MAX_ADDRESS_BITS = 22

_BITS_PER_HASH = 4


class BloomFilter:
    """A blocked Bloom filter: each hash sets a few bits in one 64-bit word, so a lookup costs one memory access."""

    def __init__(self, hashes_df: DataFrame, row_count: int):
        self._address_bits = address_bits = min(
            max(row_count.bit_length(), 1), MAX_ADDRESS_BITS
        )

        def compute_bit_masks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_indices, masks = _places(
                    batch[0].to_numpy().view(np.uint64), address_bits
                )
                yield pa.record_batch(
                    {"word": word_indices, "bits": masks.view(np.int64)}
                )

        word_masks = (
            hashes_df.mapInArrow(compute_bit_masks, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        self._words = np.zeros(1 << address_bits, np.uint64)
        self._words[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _places(hashes, self._address_bits)
        return self._words[word_indices] & masks == masks


def _places(hashes: np.ndarray, address_bits: int) -> tuple[np.ndarray, np.ndarray]:
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    )
    return (hashes >> 64 - address_bits).view(np.int64), masks
