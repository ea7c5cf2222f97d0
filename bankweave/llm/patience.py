"""Patience diff over line hashes, with grouping of aligned lines into contiguous blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def index_line_positions(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[lines[position]].append(position)
    return positions


def patience_diff(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the ``(left, right)`` positions of matching lines, increasing on both sides.

    The common prefix and suffix are aligned first. The longest common subsequence of the lines that are unique on both
    sides provides the anchors, and the gaps between anchors are aligned the same way. If a gap has no unique common
    line, repeated lines are paired in order of occurrence.
    """
    aligned = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            aligned.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            aligned.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue

        left_index, right_index = index_line_positions(
            left, left_start, left_end
        ), index_line_positions(right, right_start, right_end)
        common = [
            (positions, right_index[line])
            for line, positions in left_index.items()
            if line in right_index
        ]
        unique = [
            occurrences
            for occurrences in common
            if len(occurrences[0]) == len(occurrences[1]) == 1
        ]
        if anchors := _longest_increasing_subsequence(
            sorted(
                pair for occurrences in unique or common for pair in zip(*occurrences)
            )
        ):
            aligned += anchors
            gap_bounds = pairwise(
                [(left_start - 1, right_start - 1), *anchors, (left_end, right_end)]
            )
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in gap_bounds
            ]
    return sorted(aligned)


def find_aligned_runs(pairs: Iterable[Pair]) -> Iterator[range]:
    """Yield the range of left positions for each run of pairs that is contiguous on both sides."""
    start = expected = None
    for pair in pairs:
        if pair != expected:
            if expected:
                yield range(start, expected[0])
            start = pair[0]
        expected = pair[0] + 1, pair[1] + 1
    if expected:
        yield range(start, expected[0])


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing right positions, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
