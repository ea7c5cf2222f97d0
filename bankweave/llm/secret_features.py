"""Tokenization and feature extraction for the secret tagger: token shape, neighbouring words and file type."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankweave.llm.arrays import (
    HashIndex,
    lengths_to_bounds,
    bounds_to_segment_ids,
    segment_sums,
)
from bankweave.llm.texts import WHITESPACE, TextBatch, build_byte_mask

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_NOT_ASCII = 16
_MARK = 32
_LENGTH_BIN_EDGES = [2, 4, 6, 9, 13, 17, 21, 28, 40]
_TRANSITION_BIN_EDGES = [1, 2, 3, 5, 8, 12]
# The frequency of these characters per 1,000 bytes classifies a file as prose, mixed, or code/configuration.
_CODE_PUNCTUATION = build_byte_mask("=:{}_;")
_CODE_PUNCTUATION_BIN_EDGES = [5, 25]

CategoricalFeature = tuple[np.ndarray, int]


def _classify_char(character: str) -> int:
    if character in WHITESPACE:
        return 0
    if not character.isascii():
        return _LOWER | _NOT_HEX | _NOT_ASCII
    if not character.isalnum():
        return _MARK
    char_class = (
        _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
    )
    return char_class if character in string.hexdigits else char_class | _NOT_HEX


_CHAR_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(256))


def classify_files(batch: TextBatch) -> np.ndarray:
    return np.searchsorted(
        _CODE_PUNCTUATION_BIN_EDGES,
        1000 * batch.count(_CODE_PUNCTUATION) / np.diff(batch.bounds),
    )


class Tokens:
    """A tokenized batch of texts. A token is a word (an alphanumeric run) or any other non-whitespace character."""

    def __init__(self, texts: pa.Array):
        self.batch = TextBatch(texts)
        self._lowered = TextBatch(pc.ascii_lower(texts))
        char_classes = self.batch.classes(_CHAR_CLASSES)
        alnum_classes = char_classes & (_LOWER | _UPPER | _DIGIT)
        continues_word = (alnum_classes > 0) & np.roll(alnum_classes > 0, 1)
        starts = np.flatnonzero((char_classes > 0) & ~continues_word)
        self.spans = self.batch.spans(
            starts,
            np.flatnonzero((char_classes > 0) & ~np.roll(continues_word, -1)) + 1,
        )
        self.line_bounds = np.append(
            0, np.searchsorted(starts, self.batch.lines().ends)
        )

        self._alphabets = np.bitwise_or.reduceat(char_classes, starts)
        self._switches = segment_sums(
            continues_word & (alnum_classes != np.roll(alnum_classes, 1)),
            np.append(starts, len(char_classes)),
        )
        self._is_word = self._alphabets != _MARK

    def word_hashes(self) -> np.ndarray:
        return self._lowered.hashes(
            self.batch.spans(
                self.spans.starts[self._is_word], self.spans.ends[self._is_word]
            )
        )

    def features(
        self, vocabulary: HashIndex, file_types: np.ndarray
    ) -> Iterator[CategoricalFeature]:
        """Yield ``(category id per token, cardinality)`` for each feature template. Context never crosses lines."""
        starts, ends, bounds = self.spans
        line_ids = bounds_to_segment_ids(self.line_bounds).astype(np.int32)
        charset = (self._alphabets, 2 * _MARK)
        length = _bucketize(ends - starts, _LENGTH_BIN_EDGES)
        transitions = _bucketize(self._switches, _TRANSITION_BIN_EDGES)
        word_shapes, word_shape_count = _cross_features(charset, length)
        shape = (
            np.where(self._is_word, 128 + word_shapes, self.batch.data[starts]),
            128 + word_shape_count,
        )
        adjacent_to_previous = starts == np.roll(ends, 1), 2
        yield _cross_features(shape, adjacent_to_previous)
        yield _cross_features(charset, transitions)
        yield _cross_features(length, transitions)
        yield _cross_features(
            (
                np.repeat(file_types, np.diff(bounds)),
                len(_CODE_PUNCTUATION_BIN_EDGES) + 1,
            ),
            charset,
        )

        coarse_shape = _cross_features(
            (np.where(self._is_word, 128 + self._alphabets, shape[0]), 128 + _MARK),
            adjacent_to_previous,
        )
        padded_shapes = np.pad(coarse_shape[0], 2)
        padded_line_ids = np.pad(line_ids, 2)
        for offset in (-2, -1, 1, 2):
            neighbour = slice(2 + offset, 2 + offset + len(line_ids))
            yield padded_shapes[neighbour] * (
                padded_line_ids[neighbour] == line_ids
            ), coarse_shape[1]

        # Keys with dashes or slashes span several tokens, so also emit features for each whitespace-delimited run.
        run_bounds = np.append(np.flatnonzero(~adjacent_to_previous[0]), len(starts))
        run_charset = (
            np.bitwise_or.reduceat(self._alphabets, run_bounds[:-1]),
            2 * _MARK,
        )
        run_length = _bucketize(
            ends[run_bounds[1:] - 1] - starts[run_bounds[:-1]], _LENGTH_BIN_EDGES
        )
        run_transitions = _bucketize(
            segment_sums(self._switches, run_bounds), _TRANSITION_BIN_EDGES
        )
        for values, cardinality in (
            _cross_features(run_charset, run_transitions),
            _cross_features(run_length, run_transitions),
        ):
            yield np.repeat(values, np.diff(run_bounds)), cardinality

        word_ids = np.pad(vocabulary.find(self.word_hashes()).astype(np.int32) + 1, 2)
        word_line_ids = np.pad(line_ids[self._is_word], 2)
        word_positions = lengths_to_bounds(self._is_word)[:-1] + 2
        yield word_ids[word_positions] * self._is_word, vocabulary.missing + 2
        for neighbour in (
            word_positions - 2,
            word_positions - 1,
            word_positions + self._is_word,
        ):
            yield word_ids[neighbour] * (
                word_line_ids[neighbour] == line_ids
            ), vocabulary.missing + 2


def _bucketize(values: np.ndarray, bin_edges: list[int]) -> CategoricalFeature:
    bin_lookup = np.searchsorted(
        bin_edges, np.arange(bin_edges[-1] + 1), "right"
    ).astype(np.int32)
    return bin_lookup.take(values, mode="clip"), len(bin_edges) + 1


def _cross_features(
    first: CategoricalFeature, second: CategoricalFeature
) -> CategoricalFeature:
    return first[0].astype(np.int32) * second[1] + second[0], first[1] * second[1]
