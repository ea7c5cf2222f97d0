"""Name similarity: 200 x the longest common subsequence (LCS) length over the summed lengths, in code points.

Spark's ``levenshtein`` counts a substitution as one edit and a transposition as two, so it cannot give this score. The
LCS length comes from the bit-parallel recurrence of Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from bankweave.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BITS = 64
_MAX_MACHINE_WORDS = 4
_PAIRS_PER_STEP = 2_048
_ENCODED_PAIRS_PER_BATCH = 8_192


def indel_ratio(left: Column | str, right: Column | str) -> Column:
    """Return the unrounded similarity score, from 0 to 100.

    The comparison is case- and accent-sensitive. Two empty strings score 100, and a null input returns null.
    """
    return arrow_udf(score_batch, DoubleType())(left, right)


def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``indel_ratio`` element-wise for two Arrow string arrays."""
    is_equal = pc.equal(left, right)
    lengths = np.stack(
        [pc.utf8_length(side).fill_null(0).to_numpy() for side in (left, right)]
    ).astype(np.int64)
    word_counts = -(-lengths[0].clip(min=1) // _WORD_BITS) * ~is_equal.fill_null(
        True
    ).to_numpy(zero_copy_only=False)
    is_long = (word_counts > 0) & (
        lengths.max(axis=0) > _MAX_MACHINE_WORDS * _WORD_BITS
    )
    texts = np.stack([side.to_numpy(zero_copy_only=False) for side in (left, right)])

    lcs_lengths = lengths[0].copy()
    for word_count in range(1, _MAX_MACHINE_WORDS + 1):
        pair_indices = np.flatnonzero((word_counts == word_count) & ~is_long)
        pair_indices = pair_indices[np.argsort(lengths[1, pair_indices])]
        for start in range(0, len(pair_indices), _PAIRS_PER_STEP):
            batch = pair_indices[start : start + _PAIRS_PER_STEP]
            lcs_lengths[batch] = _lcs_lengths_batched(
                texts[:, batch], lengths[:, batch]
            )
    lcs_lengths[is_long] = list(map(_lcs_length_scalar, *texts[:, is_long]))

    total_lengths = lengths.sum(axis=0)
    scores = np.where(
        total_lengths == 0, 100.0, 200 * lcs_lengths / np.maximum(total_lengths, 1)
    )
    return pa.array(scores, mask=is_equal.is_null().to_numpy(zero_copy_only=False))


class PairScorer:
    """Scores pairs from one array of non-empty strings. Each string is decoded once and reused across pairs."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        char_ids, self._alphabet = _encode_texts(texts.to_numpy(zero_copy_only=False))
        max_length = _MAX_MACHINE_WORDS * _WORD_BITS
        self._letters_from = np.lib.stride_tricks.sliding_window_view(
            np.pad(char_ids, (0, max_length)), max_length
        )
        self._frequency_rank = np.argsort(np.argsort(-np.bincount(char_ids)))

    def letter_counts(self, text_slice: slice, num_buckets: int) -> np.ndarray:
        """Return character counts indexed by ``[bucket, text]``.

        Buckets are assigned in descending order of frequency and wrap around, so rarer characters share them.
        """
        lengths = self.sizes[text_slice]
        start = self._starts[text_slice.start]
        buckets = (self._frequency_rank % num_buckets).take(
            self._letters_from[start : start + lengths.sum(), 0]
        )
        flat_indices = buckets * len(lengths) + np.repeat(
            np.arange(len(lengths)), lengths
        )
        counts = np.bincount(
            flat_indices, minlength=num_buckets * len(lengths)
        ).reshape(num_buckets, -1)
        return counts.astype(np.min_scalar_type(lengths.max()))

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute ``indel_ratio`` for the strings at these indices. Fastest when ``left`` has few distinct values."""
        if (
            max(self.sizes[left].max(), self.sizes[right].max())
            > _MAX_MACHINE_WORDS * _WORD_BITS
        ):
            return score_batch(
                self._texts.take(left), self._texts.take(right)
            ).to_numpy()
        unique_left, inverse = np.unique(left, return_inverse=True)
        masks = _build_match_masks(self._letters(unique_left), self._alphabet)
        order = np.argsort(self.sizes[right].astype(np.int16), kind="stable")
        lcs_lengths = np.zeros(len(left), np.int64)
        for batch in np.array_split(order, -(-len(left) // _ENCODED_PAIRS_PER_BATCH)):
            lcs_lengths[batch] = _lcs_lengths_from_masks(
                masks, inverse[batch] * self._alphabet, self._letters(right[batch])
            )
        return 200 * lcs_lengths / (self.sizes[left] + self.sizes[right])

    def _letters(self, text_indices: np.ndarray) -> np.ndarray:
        """Return zero-padded character IDs indexed by ``[position, text]``."""
        lengths = self.sizes[text_indices]
        char_ids = np.ascontiguousarray(
            self._letters_from[self._starts[text_indices], : lengths.max()].T
        )
        char_ids[lengths.min() :] *= (
            np.arange(lengths.min(), lengths.max())[:, None] < lengths
        )
        return char_ids


def _encode_texts(texts: np.ndarray) -> tuple[np.ndarray, int]:
    """Encode the concatenated strings as dense character IDs from 1. Return the IDs and alphabet size, including 0."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    id_lookup = np.cumsum(np.bincount(code_points) > 0)
    return (
        id_lookup.astype(np.min_scalar_type(id_lookup[-1])).take(code_points),
        int(id_lookup[-1]) + 1,
    )


def _encode_pairs(texts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Return zero-padded character IDs indexed by ``[side, position, pair]``, and the alphabet size."""
    char_ids, alphabet_size = _encode_texts(texts.ravel())
    padded_ids = np.zeros((*lengths.shape, lengths.max()), char_ids.dtype)
    padded_ids[np.arange(lengths.max()) < lengths[..., None]] = char_ids
    return np.ascontiguousarray(padded_ids.transpose(0, 2, 1)), alphabet_size


def _lcs_lengths_batched(texts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute vectorized LCS lengths for pairs that fit in a few machine words, one right-hand character per step."""
    (left, right), alphabet_size = _encode_pairs(texts, lengths)
    masks = _build_match_masks(left[: lengths[0].max()], alphabet_size)
    return _lcs_lengths_from_masks(
        masks, np.arange(lengths.shape[1]) * alphabet_size, right[: lengths[1].max()]
    )


def _build_match_masks(left: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build bitmasks of each character's positions, indexed by ``[word, text * alphabet_size + char_id]``."""
    offsets = np.arange(left.shape[1]) * alphabet_size
    masks = np.zeros(
        (-(-len(left) // _WORD_BITS), len(offsets) * alphabet_size), np.uint64
    )
    for position, char_ids in enumerate(left):
        np.add.at(
            masks[position // _WORD_BITS],
            offsets + char_ids,
            np.uint64(1 << position % _WORD_BITS),
        )
    masks[:, ::alphabet_size] = 0
    return masks


def _lcs_lengths_from_masks(
    masks: np.ndarray, offsets: np.ndarray, right: np.ndarray
) -> np.ndarray:
    word_count = len(masks)
    unmatched = ~np.zeros((word_count, len(offsets)), np.uint64)
    for char_ids in right:
        mask_indices, carry = offsets + char_ids, False
        for word_index, (word, word_masks) in enumerate(zip(unmatched, masks)):
            matches = word & word_masks.take(mask_indices)
            word_sum = word + matches
            if word_index:
                word_sum += carry
            if word_index + 1 < word_count:
                carry = (
                    (word_sum < word) | carry & (word_sum == word)
                    if word_index
                    else word_sum < word
                )
            np.bitwise_or(word_sum, word - matches, out=word)
    return np.bitwise_count(~unmatched).sum(axis=0)


def _lcs_length_scalar(left: str, right: str) -> int:
    """Compute the LCS length of long strings, using the same recurrence on arbitrary-precision integers."""
    masks: dict[str, int] = {}
    for position, char in enumerate(left):
        masks[char] = masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()
