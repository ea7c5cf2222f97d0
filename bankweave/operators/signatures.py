"""Signature join keys that two similar names are guaranteed to share.

Names that reach a threshold are at most ``k`` insertions and deletions apart. Split the probe name into ``k + 1``
segments, each with one selected bigram, and number them from 0. Then some segment ``i`` is unchanged and has exactly
``i`` edits before it (Li et al., "Pass-Join", PVLDB 2011), and the segment after the last such one has at most one
edit. So the other name contains that bigram at most ``i`` positions away, followed by the next letter or, if that
letter starts the next segment and was deleted, by the one after it.

The indexed side therefore emits all its trigrams with their position bucket, and the probe side only the selected
ones. Any selection finds every matching pair. A frequency profile is used to avoid words that most names share and to
salt the remaining hot keys across several tasks; it affects performance only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bankweave.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# ``before`` and ``after`` are letter-count bitmaps of the text on either side of the key; see ``_build_letter_bitmaps``.
KEY_SCHEMA = "key long, id long, length int, before long, after long, edits_before int"

NAMES_PER_KEY = 4_000

# Appended to every name, so a name too short for all its segments can place the remaining ones at its end.
_END_PADDING = "\0\0\0"
_SLOT_BITS = 18
_LETTER_CLASSES = 256
_NAMES_PER_BATCH = 1_024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NameBatch:
    """Padded names concatenated into one array of code points, with the hash of the trigram at each offset."""

    def __init__(self, names: Sequence[str]):
        self.lengths = np.fromiter(map(len, names), np.int64, len(names))
        self.owner, self.position = expand_counts(self.lengths + len(_END_PADDING))
        self.starts = np.flatnonzero(self.position == 0)
        self.codes = np.frombuffer(
            _END_PADDING.join([*names, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        self.pairs = mix_hashes(self.codes << np.uint64(21), np.roll(self.codes, -1))
        self.trigrams = mix_hashes(self.pairs, np.roll(self.codes, -2))
        self.zone = _position_bucket(self.position)

    def placed_trigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets from the first letter through the end of each name, and their positional trigram keys."""
        offsets = np.flatnonzero(self.position <= self.lengths[self.owner])
        return offsets, _key(
            self.trigrams[offsets], self.zone[offsets], self.position[offsets]
        )


class IndexProfile(NamedTuple):
    """Fixed-size frequency statistics sampled from the indexed side. Each sampled name represents ``weight`` names."""

    keys_of: Callable[[NameBatch], tuple[np.ndarray, np.ndarray]]
    keys: np.ndarray
    trigrams: np.ndarray
    weight: float
    first_bit: np.ndarray
    bit_count: np.ndarray

    def sightings(self, keys: np.ndarray) -> np.ndarray:
        return self.keys[_hash_slot(keys)].astype(np.int64)

    def salt_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of salts for each key, ignoring counts near the hash table's noise level."""
        sample_counts = self.sightings(keys)
        return 1 + (
            sample_counts * (sample_counts > 16) * (self.weight / NAMES_PER_KEY)
        ).astype(np.int64)


def build_index_profile(
    sample: Sequence[str],
    name_count: int,
    keys_of: Callable = NameBatch.placed_trigrams,
) -> IndexProfile:
    """Build the profile of the indexed side from a sample of its ``name_count`` names."""
    names = NameBatch(sample or ["?"])
    counts = [
        np.bincount(_hash_slot(hashes), minlength=1 << _SLOT_BITS)
        .clip(max=0xFFFF)
        .astype(np.uint16)
        for hashes in (keys_of(names)[1], names.trigrams)
    ]
    # Allocate the 64 bits in proportion to the spread of each letter's count. The rarest letters share other counters.
    spread = np.sqrt(
        np.bincount(
            names.codes[names.codes > 0].astype(np.uint8), minlength=_LETTER_CLASSES
        )
    )
    bit_letters = (
        np.argsort(-spread[:, None] / (np.arange(64) + 0.5), axis=None)[:64] // 64
    )
    letters, first_bit, bit_count = np.unique(
        np.sort(bit_letters), return_index=True, return_counts=True
    )
    counter_idx = np.arange(_LETTER_CLASSES) % len(letters)
    counter_idx[letters] = np.arange(len(letters))
    return IndexProfile(
        keys_of,
        *counts,
        name_count / len(names.lengths),
        first_bit[counter_idx],
        bit_count[counter_idx],
    )


def index_keys(
    profile: IndexProfile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index-side key rows from batches of ``(id, name)``, assigning each row one of its key's salts."""
    for ids, names in steps(batches):
        offsets, keys = profile.keys_of(names)
        salts = ids[names.owner[offsets]] % profile.salt_counts(keys)
        yield _build_key_rows(
            profile,
            ids,
            names,
            offsets,
            mix_hashes(keys, salts),
            np.zeros_like(offsets),
        )


def probe_keys(
    profile: IndexProfile, edits_per_letter: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield probe-side key rows for each selected trigram in every position bucket it can shift to."""
    for ids, names in steps(batches):
        segment_counts = 1 + (names.lengths * edits_per_letter + 1e-9).astype(np.int64)
        selected, (_, edits) = _select_rarest_pairs(
            names, segment_counts, profile
        ), expand_counts(segment_counts)

        adjacent = np.flatnonzero(np.diff(selected) == 2)
        skip_grams = mix_hashes(
            names.pairs[selected[adjacent]], names.codes[selected[adjacent] + 3]
        )
        trigrams = np.concatenate([names.trigrams[selected], skip_grams])
        offsets, edits = (
            np.concatenate([values, values[adjacent]]) for values in (selected, edits)
        )

        max_position = names.position[offsets] + edits
        first_bucket = _position_bucket(np.maximum(max_position - 2 * edits, 0))
        trigram_idx, bucket_offset = expand_counts(
            _position_bucket(max_position) - first_bucket + 1
        )
        keys = _key(
            trigrams[trigram_idx],
            first_bucket[trigram_idx] + bucket_offset,
            max_position[trigram_idx],
        )
        yield build_probe_rows(
            profile, ids, names, offsets[trigram_idx], keys, edits[trigram_idx]
        )


def build_probe_rows(
    profile: IndexProfile, ids, names: NameBatch, offsets, keys, edits_before
) -> pa.RecordBatch:
    """Build probe-side key rows, replicating each key across all of its salts."""
    key_idx, salts = expand_counts(profile.salt_counts(keys))
    return _build_key_rows(
        profile,
        ids,
        names,
        offsets[key_idx],
        mix_hashes(keys[key_idx], salts),
        edits_before[key_idx],
    )


def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, NameBatch]]:
    """Yield ids and names in chunks small enough for their arrays to fit in the CPU cache."""
    for batch in batches:
        for start in range(0, len(batch), _NAMES_PER_BATCH):
            chunk = batch.slice(start, _NAMES_PER_BATCH)
            yield chunk["id"].to_numpy(), NameBatch(
                chunk["name"].to_numpy(zero_copy_only=False)
            )


def _build_key_rows(
    profile: IndexProfile, ids, names: NameBatch, offsets, keys, edits_before
) -> pa.RecordBatch:
    before, after = _build_letter_bitmaps(names, profile)
    name_idx = names.owner[offsets]
    columns = {
        "key": keys.view(np.int64),
        "id": ids[name_idx],
        "length": names.lengths[name_idx].astype(np.int32),
        "before": before[offsets].view(np.int64),
        "after": after[offsets].view(np.int64),
        "edits_before": edits_before.astype(np.int32),
    }
    return pa.RecordBatch.from_pydict(columns)


def _select_rarest_pairs(
    names: NameBatch, segment_counts: np.ndarray, profile: IndexProfile
) -> np.ndarray:
    """Return the sorted offsets of each name's most selective bigrams, either all at even or all at odd positions."""
    bucket_frequency = sum(
        profile.sightings(_key(names.trigrams, names.zone, parity)) for parity in (0, 1)
    )
    cost = 10 * bucket_frequency + profile.trigrams[_hash_slot(names.trigrams)]
    name_idx, segment_idx = expand_counts(segment_counts)

    def select_lowest_cost(parity: int) -> np.ndarray:
        lengths = names.lengths[names.owner]
        at_end = names.position == lengths
        candidates = np.flatnonzero(
            (names.position % 2 == parity) & (names.position < lengths) | at_end
        )
        ranked = candidates[
            np.argsort(
                (2 * names.owner[candidates] + at_end[candidates] << 32)
                + cost[candidates]
            )
        ]
        available = np.bincount(names.owner[candidates])
        return ranked[
            (np.cumsum(available) - available)[name_idx]
            + np.minimum(segment_idx, available[name_idx] - 1)
        ]

    even = select_lowest_cost(0)
    odd = select_lowest_cost(1)
    return np.sort(
        np.where(
            (np.bincount(name_idx, cost[even] - cost[odd]) <= 0)[name_idx], even, odd
        )
    )


def _build_letter_bitmaps(
    names: NameBatch, profile: IndexProfile
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit letter-count bitmaps of the prefix before each offset and of the suffix starting at it.

    Each occurrence of a letter flips the next of that letter's bits in turn. The Hamming distance between two bitmaps
    is therefore a lower bound on the insertions and deletions between the two strings.
    """
    letters = names.codes.astype(np.uint8)
    by_counter = np.argsort(profile.first_bit.astype(np.uint8)[letters], kind="stable")
    first_bit = profile.first_bit[letters[by_counter]]
    bit_count = profile.bit_count[letters[by_counter]]
    run_lengths = np.diff(
        np.flatnonzero(
            np.diff(names.owner[by_counter] * 64 + first_bit, prepend=-1, append=-1)
        )
    )
    run_idx, occurrence = expand_counts(run_lengths)

    def cumulative_xor(occurrences: np.ndarray) -> np.ndarray:
        flips = np.zeros(len(letters) + 1, np.uint64)
        flips[by_counter + 1] = np.uint64(1) << (
            first_bit + occurrences % bit_count
        ).astype(np.uint64)
        return np.bitwise_xor.accumulate(flips)

    forwards = cumulative_xor(occurrence)
    backwards = cumulative_xor(run_lengths[run_idx] - 1 - occurrence)
    starts = names.starts[names.owner]
    ends = (names.starts + names.lengths + len(_END_PADDING))[names.owner]
    return forwards[:-1] ^ forwards[starts], backwards[ends] ^ backwards[:-1]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts into group and within-group indices: ``[2, 3]`` gives ``[0, 0, 1, 1, 1]``, ``[0, 1, 0, 1, 2]``."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def _position_bucket(positions: np.ndarray) -> np.ndarray:
    """Map positions to buckets that widen along the name, because later trigrams can shift further."""
    return (8 * np.log1p(positions / 48)).astype(np.int64)


def _key(
    trigrams: np.ndarray, buckets: np.ndarray, positions: np.ndarray | int
) -> np.ndarray:
    """Hash each trigram with its position bucket and position parity.

    Each edit shifts a trigram by one position, so the number of preceding edits determines its parity.
    """
    return mix_hashes(trigrams, 2 * buckets + (positions & 1))


def mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes + values.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def _hash_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.intp)
