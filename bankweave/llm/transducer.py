"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

A state is the text read since the last final token boundary, meaning one that no further input can change. Each
transition consumes a character and emits the number of tokens it finalizes. The full transducer would have many
millions of states, so it is determinized lazily: each transition is compiled on first use.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from itertools import pairwise
from math import inf

import numpy as np

START_STATE = 0
# Marks the end of a text and flushes the pending tokens. Symbols 1 to 4 represent characters that never merge. They
# also flush, then emit that many extra tokens: one if the character is in the vocabulary, otherwise one per byte.
FLUSH_SYMBOL = 0
SPACE_MARKER = "▁"

_FIRST_LETTER_SYMBOL = 5
_SLOT_BITS = 21
_MOST_TRANSITIONS = 600_000
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class CountingTransducer:
    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unfinished = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._letters = sorted(
            {char for piece in scores if len(piece) > 1 for char in piece}
        )
        self._symbol_count = _FIRST_LETTER_SYMBOL + len(self._letters)

        self.symbol_of = np.repeat(
            np.arange(1, 5, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1]),
        )
        self.symbol_of[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self.symbol_of[list(map(ord, self._letters))] = range(
            _FIRST_LETTER_SYMBOL, self._symbol_count
        )
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE_MARKER)]

        bigrams = {pair for piece in scores for pair in pairwise(map(ord, piece))}
        self._may_merge = np.zeros((self._symbol_count, self._symbol_count), bool)
        self._may_merge[tuple(self.symbol_of[np.array(list(bigrams)).T])] = True
        self._forget()

    def resume(self, pending_text: str) -> int:
        """Return the state ID for the pending text. May clear the caches to bound memory, invalidating earlier IDs."""
        if len(self._transitions) > _MOST_TRANSITIONS:
            self._forget()
        return self._state(pending_text)

    def pending(self, state: int) -> str:
        return self._pending[state]

    def synchronizes(self, symbols: np.ndarray) -> np.ndarray:
        """Check whether each column leads all states to the same state, i.e. has an adjacent pair no piece spans."""
        return ~self._may_merge[symbols[:-1], symbols[1:]].all(axis=0)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state through its own column of symbols and return the end states and emitted token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for row in symbols:
            keys = states * self._symbol_count + row
            slots = (keys * _HASH_MULTIPLIER >> 64 - _SLOT_BITS) + (1 << _SLOT_BITS - 1)
            cached_keys, transitions = self._recent.take(slots, axis=0).T
            if len(cache_misses := np.flatnonzero(cached_keys != keys)):
                transitions[cache_misses] = [
                    self._transition(key) for key in keys[cache_misses].tolist()
                ]
                self._recent[slots[cache_misses]] = np.stack(
                    [keys[cache_misses], transitions[cache_misses]], axis=1
                )
            states = transitions >> 32
            token_counts += transitions & 0xFFFFFFFF
        return states, token_counts

    def _forget(self) -> None:
        self._pending, self._states, self._transitions, self._known_ends = (
            [""],
            {"": START_STATE},
            {},
            {},
        )
        self._recent = np.zeros((1 << _SLOT_BITS, 2), np.int64)

    def _state(self, pending_text: str) -> int:
        if pending_text not in self._states:
            self._states[pending_text] = len(self._pending)
            self._pending.append(pending_text)
        return self._states[pending_text]

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state, symbol = divmod(key, self._symbol_count)
            pending_text, token_count = self._compile(self._pending[state], symbol)
            self._transitions[key] = self._state(pending_text) << 32 | token_count
        return self._transitions[key]

    def _compile(self, pending_text: str, symbol: int) -> tuple[str, int]:
        """Return the new pending text and the number of tokens finalized by consuming ``symbol``.

        For any continuation, a token ends either here or at the start of an incomplete piece, and BPE tokenizes the
        text before a boundary independently of what follows. Boundaries shared by all such prefixes are thus final.
        """
        if symbol < _FIRST_LETTER_SYMBOL:
            return "", self._token_ends(pending_text).bit_count() + symbol
        text = pending_text + self._letters[symbol - _FIRST_LETTER_SYMBOL]
        boundary_mask = self._token_ends(text)
        for start in range(len(text)):
            if boundary_mask and text[start:] in self._unfinished:
                boundary_mask &= self._token_ends(text[:start])
        return text[boundary_mask.bit_length() :], boundary_mask.bit_count()

    def _token_ends(self, text: str) -> int:
        """Return a bitmask with bit ``i`` set if a token ends at character ``i``.

        The highest-scoring pair is merged first, with ties going to the leftmost.
        """
        if text not in self._known_ends:
            boundaries = list(range(len(text) + 1))
            while merge_scores := [
                self._scores.get(text[start:end], -inf)
                for start, end in zip(boundaries, boundaries[2:])
            ]:
                if (best_score := max(merge_scores)) == -inf:
                    break
                del boundaries[merge_scores.index(best_score) + 1]
            self._known_ends[text] = sum(1 << boundary for boundary in boundaries) >> 1
        return self._known_ends[text]
