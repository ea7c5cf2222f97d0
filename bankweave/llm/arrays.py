"""NumPy helpers for the 64-bit hashes and ragged arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one scrambling of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of several unsigned 64-bit columns. The order of the columns counts."""
    hashes = GOLDEN_RATIO
    for values in columns:
        hashes = hashes + values
        hashes *= GOLDEN_RATIO
        hashes ^= hashes >> 32
    return mix64(hashes)


def permutation_multipliers(count: int) -> np.ndarray:
    """Odd multipliers, each of which puts well-mixed hashes in another order."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO) | 1


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable ``argsort`` of well-mixed hashes, several times faster: positions ride in the low bits of a sort."""
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low_bits).view(np.int64)
    in_order = hashes[order]
    return (
        order[np.argsort(in_order, kind="stable")]
        if (in_order[1:] < in_order[:-1]).any()
        else order
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each distinct hash, by rising hash, and for each position the number of its hash."""
    order = argsort_hashes(hashes)
    starts = find_run_starts(hashes[order])
    numbers = np.empty(len(hashes), np.int64)
    numbers[order] = bounds_to_segment_ids(np.append(starts, len(hashes)))
    return order[starts], numbers


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each segment begins, and the last one ends, when segments of these lengths are laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``counts[i]`` numbers from each ``starts[i]`` on, end to end."""
    bounds = lengths_to_bounds(counts) * step
    return np.arange(0, bounds[-1], step) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment, which is zero for an empty one."""
    filled = bounds[1:] > bounds[:-1]
    sums = np.zeros(len(filled), np.result_type(values, np.int64))
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


class HashIndex:
    """Finds well-mixed hashes in a sorted array in constant time, through a directory of their leading bits."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.missing = len(sorted_hashes)
        self._hashes = np.append(sorted_hashes, ~np.uint64(0))
        self._shift = 64 - (self.missing.bit_length() + 2)
        slots = (sorted_hashes >> self._shift).view(np.int64)
        self._directory = np.full(1 << (64 - self._shift), self.missing)
        firsts = find_run_starts(slots)
        self._directory[slots[firsts]] = firsts

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The first position of each hash, or ``missing``, which is one past the last."""
        at = self._directory[(hashes >> self._shift).view(np.int64)]
        early = np.flatnonzero(self._hashes[at] < hashes)
        while len(early):
            at[early] += 1
            early = early[self._hashes[at[early]] < hashes[early]]
        return np.where(self._hashes[at] == hashes, at, self.missing)
