"""Byte-level BPE tokenization with a cache of token ids per distinct word."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bankweave.llm.arrays import lengths_to_bounds, distinct, concat_ranges
from bankweave.llm.texts import WORD_BYTES, Spans, TextBatch, build_byte_mask

_MAX_CACHED_IDS = 6_000_000
_ALPHANUMERIC = build_byte_mask(string.ascii_letters + string.digits)
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_MAY_END_IN_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_byte_bpe(path: str) -> str:
    """Read a ``tokenizers`` JSON file and validate that it is plain byte-level BPE, which splits before whitespace."""
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_whitespace_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_whitespace_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class ByteBpe:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_ids = range(self._tokenizer.get_vocab_size())
        self.tokens = [
            self._tokenizer.decode([token_id], skip_special_tokens=False)
            for token_id in vocab_ids
        ]
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in vocab_ids]
        )
        punctuation = set(string.punctuation)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            punctuation -= set(re.findall("(?<=[A-Za-z0-9]).", added_token.content))
        self._punctuation = build_byte_mask("".join(punctuation))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the bounds of each text's ids. No special tokens are added."""
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        batch = TextBatch(texts)
        words = _words(batch, self._punctuation)
        hashes = batch.hashes(words)
        unique_indices, inverse = distinct(hashes)
        uncached = unique_indices[
            self._hashes[np.searchsorted(self._hashes, hashes[unique_indices])]
            != hashes[unique_indices]
        ]
        self._remember(
            hashes[uncached], batch.raw, words.starts[uncached], words.ends[uncached]
        )

        starts, counts = (
            self._places[np.searchsorted(self._hashes, hashes[unique_indices])]
            .take(inverse, axis=0)
            .T
        )
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_bounds(counts)[words.bounds],
        )

    def _forget(self) -> None:
        """Reset the cache, which maps sorted 64-bit word hashes to an (offset, length) slice of ``_ids``."""
        self._hashes, self._places, self._ids = (
            ~np.zeros(1, np.uint64),
            np.zeros((1, 2), np.int32),
            np.empty(0, "<u4"),
        )

    def _remember(
        self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        words = [
            raw[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        (encoded,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, "<u4")
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), lengths_to_bounds(ends - starts)
        )
        insert_at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_at, hashes)
        self._places = np.insert(
            self._places,
            insert_at,
            np.stack([len(self._ids) + bounds[:-1], np.diff(bounds)], 1),
            axis=0,
        )
        self._ids = np.concatenate([self._ids, ids])


def _words(batch: TextBatch, punctuation_mask: bytes) -> Spans:
    """Split the texts into words at two kinds of boundary that no token can span.

    The first is ASCII whitespace after a character known not to be whitespace. The second is a ``punctuation_mask``
    byte after an ASCII letter or digit, a sequence that occurs in no special token.
    """
    is_boundary = batch.mask(punctuation_mask) & np.roll(batch.mask(_ALPHANUMERIC), 1)
    ends = batch.runs(WORD_BYTES).ends
    last_bytes = batch.data[ends - 1]
    is_boundary[
        ends[
            (last_bytes > 0x20)
            & ~((last_bytes >= 0x80) & _MAY_END_IN_SPACE[batch.data[ends - 2]])
        ]
    ] = True
    is_boundary[batch.bounds[:-1]] = is_boundary[batch.bounds[1:] - 1] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.delete(
        np.arange(len(boundaries)), np.searchsorted(boundaries, batch.bounds[1:] - 1)
    )
    return batch.spans(boundaries[start_indices], boundaries[start_indices + 1])
