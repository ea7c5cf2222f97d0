"""Vectorized word splitting and hashing over a batch of texts stored in one contiguous UTF-8 buffer."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from bankweave.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    segment_sums,
)

WHITESPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_SPAN_BYTES = 32


def build_byte_mask(characters: str, inverted: bool = False) -> bytes:
    """Build a ``TextBatch.mask`` lookup table that selects these ASCII characters, or all other bytes if ``inverted``."""
    return bytes((chr(byte) in characters) != inverted for byte in range(256))


WORD_BYTES = build_byte_mask(WHITESPACE, inverted=True)
TERM_BYTES = build_byte_mask(WHITESPACE + string.punctuation, inverted=True)
CONTINUATION_BYTES = bytes(0x80 <= byte < 0xC0 for byte in range(256))


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """Concatenated texts, each terminated by a newline. Text ``i`` starts at byte offset ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary())
        self.raw = b"\n".join([*encoded.to_pylist(), b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = lengths_to_bounds(pc.binary_length(encoded).to_numpy() + 1)

    def classes(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def mask(self, table: bytes) -> np.ndarray:
        return self.classes(table).view(bool)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes selected by ``table`` in each text."""
        return segment_sums(self.classes(table), self.bounds)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def runs(self, table: bytes) -> Spans:
        """Return the maximal runs of bytes selected by ``table``, which must not select the newline."""
        boundaries = np.flatnonzero(np.diff(self.mask(table), prepend=False))
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        starts = spans.starts
        lengths = spans.ends - spans.starts
        uint64_windows = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(8), strides=(1,)
        )
        hashes = mix64(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        active_spans = np.flatnonzero(
            (lengths > 8) & (lengths <= _MAX_SHORT_SPAN_BYTES)
        )
        for offset in range(8, _MAX_SHORT_SPAN_BYTES, 8):
            remaining_bytes = lengths[active_spans] - offset
            blocks = (
                uint64_windows[starts[active_spans] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[active_spans] = mix64(hashes[active_spans] + blocks)
            active_spans = active_spans[remaining_bytes > 8]
        long_spans = np.flatnonzero(lengths > _MAX_SHORT_SPAN_BYTES)
        byte_ranges = zip(starts[long_spans].tolist(), spans.ends[long_spans].tolist())
        hashes[long_spans] = np.fromiter(
            (xxh3_64_intdigest(self.raw[start:end]) for start, end in byte_ranges),
            np.uint64,
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within each text."""
        continuations = np.flatnonzero(self.mask(CONTINUATION_BYTES))
        text_starts = self.bounds[
            np.searchsorted(self.bounds, byte_offsets, "right") - 1
        ]
        continuation_counts = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - continuation_counts


def extract_terms(texts: pa.Array) -> tuple[TextBatch, Spans]:
    """Lowercase the texts and split them into terms on ASCII whitespace and punctuation."""
    batch = TextBatch(pc.utf8_lower(texts))
    return batch, batch.runs(TERM_BYTES)


def shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` words within a text. Return the hashes and their per-text bounds."""
    hashes = word_hashes
    for offset in range(1, width):
        hashes = hashes[:-1] * GOLDEN_RATIO + word_hashes[offset:]
    shingle_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return mix64(hashes[concat_ranges(bounds[:-1], shingle_counts)]), lengths_to_bounds(
        shingle_counts
    )
