"""Detect credentials in text with three regex patterns and a conditional random field (CRF) for secrets they miss.

The CRF assigns each token a BIO tag (beginning, inside or outside of a secret). The corpus is unlabeled, so the CRF is
trained on a bounded sample of excerpts, with regex matches as labels and with synthetic credentials injected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from bankweave.llm.arrays import HashIndex
from bankweave.llm.crf import ChainCrf
from bankweave.llm.secret_examples import SyntheticExampleGenerator
from bankweave.llm.secret_features import Tokens, classify_files
from bankweave.llm.tasks import (
    WorkerCache,
    bounded_sample,
    apply_text_udf,
    deterministic_uniform,
    to_valid_text,
)
from bankweave.llm.texts import TextBatch

OUTSIDE, BEGIN, INSIDE = range(3)


class SecretPattern(NamedTuple):
    """A regex rule for one kind of secret.

    A match counts only if its value (the last capture group, or the whole match if there is none) has at least
    ``shortest`` characters. ``hint`` is a prefilter regex: texts that do not match it are skipped.
    """

    expression: str
    shortest: int
    hint: str


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
PATTERNS = {
    "assign": SecretPattern(
        _ASSIGNMENT_REGEX + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, _ASSIGNMENT_REGEX
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", 20, "AKIA"),
    "hex": SecretPattern("[0-9a-f]{24,}", 24, "[0-9a-f]{24}"),
}
LEARNED_KIND = "learned"
SECRET_KINDS = [*PATTERNS, LEARNED_KIND]

EXCERPT_CHARACTERS = 160

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_MIN_WORD_FREQUENCY = 8
_TRAINING_ITERATIONS = 60
_REGULARIZATION = 0.2


class TrainingExample(NamedTuple):
    text: str
    secrets: list[tuple[int, int]]
    file_kind: int


class SecretTagger:
    """A CRF sequence tagger and its vocabulary, both fitted to ``examples``."""

    def __init__(self, examples: Sequence[TrainingExample]):
        tokens = Tokens(pa.array([example.text for example in examples]))
        word_hashes, frequencies = np.unique(tokens.word_hashes(), return_counts=True)
        self._vocabulary = HashIndex(word_hashes[frequencies >= _MIN_WORD_FREQUENCY])

        starts, ends = map(tokens.batch.code_points, tokens.spans[:2])
        tags = np.full(len(starts), OUTSIDE)
        for example, (first, last) in zip(examples, pairwise(tokens.spans.bounds)):
            for start, end in example.secrets:
                secret_tokens = first + np.flatnonzero(
                    (ends[first:last] > start) & (starts[first:last] < end)
                )
                tags[secret_tokens], tags[secret_tokens[:1]] = INSIDE, BEGIN

        features, sizes = zip(
            *tokens.features(
                self._vocabulary, np.array([example.file_kind for example in examples])
            )
        )
        self._field = ChainCrf(3, sizes)
        self._field.fit(
            features, tags, tokens.line_bounds, _TRAINING_ITERATIONS, _REGULARIZATION
        )

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return ``(text index, start, end)`` for each tagged secret. Each line is decoded as a separate sequence."""
        tokens = Tokens(texts)
        features = (
            values
            for values, _ in tokens.features(
                self._vocabulary, classify_files(tokens.batch)
            )
        )
        tags = np.append(self._field.viterbi(features, tokens.line_bounds), OUTSIDE)
        is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
        is_continuation[tokens.line_bounds] = False
        first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
        last_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))
        offsets = tokens.batch.code_points(
            np.stack(
                [tokens.spans.starts[first_tokens], tokens.spans.ends[last_tokens]]
            )
        )
        return zip(
            (np.searchsorted(tokens.spans.bounds, first_tokens, "right") - 1).tolist(),
            *offsets.tolist(),
        )


def train_secret_tagger(
    docs: DataFrame, sample_size: int = 2_000, num_synthetic: int = 3_000
) -> SecretTagger:
    """Train the tagger on ``num_synthetic`` synthetic phrases and one excerpt from each of up to ``sample_size`` texts.

    Sampling is deterministic and depends only on the rows. With no input text, only the synthetic phrases are used.
    """
    text = col("text")
    sample_key = deterministic_uniform("doc_id", "text")
    sample_df = bounded_sample(
        docs.select("doc_id", to_valid_text("text").alias("text")),
        docs.count(),
        sample_size,
        sample_key,
    )
    start = 1 + pmod(
        xxhash64(text), greatest(length(text) - EXCERPT_CHARACTERS, lit(1))
    ).cast("int")
    file_kind = apply_text_udf(
        lambda texts: pa.array(classify_files(TextBatch(texts))), "long", text
    )
    excerpts = sorted(
        map(
            tuple,
            sample_df.select(
                substring(text, start, EXCERPT_CHARACTERS), file_kind
            ).collect(),
        )
    )
    return SecretTagger(list(generate_training_examples(excerpts, num_synthetic)))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array for each row.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Secrets are sorted by start, then
    in ``SECRET_KINDS`` order. Regex matches are always reported in full, so an assignment starts at its keyword. Spans
    from the tagger are added unless a regex match covers them.

    Texts are scanned without truncation; null and empty texts have no secrets. Null ids and duplicate rows are passed
    through, other columns are ignored, and empty input produces empty output.
    """
    tagger_cache = WorkerCache(docs.sparkSession, lambda: tagger)
    schema = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(
        "doc_id",
        apply_text_udf(
            lambda texts: scan_texts(texts, tagger_cache.get()), schema, "text"
        ).alias("secrets"),
    )


def scan_texts(texts: pa.Array, tagger: SecretTagger) -> pa.Array:
    spans_by_text = [
        [(start, kind, end) for start, kind, end, _ in matches]
        for matches in _find_pattern_matches(texts)
    ]
    for text_index, start, end in tagger.spans(texts):
        spans_by_text[text_index].append((start, SECRET_KINDS.index(LEARNED_KIND), end))
    return pa.array(
        [list(_drop_covered_spans(spans)) for spans in spans_by_text],
        pa.list_(_SPAN_TYPE),
    )


def generate_training_examples(
    excerpts: Sequence[tuple[str, int]], num_synthetic: int, seed: int = 0
) -> Iterator[TrainingExample]:
    """Yield each excerpt with a synthetic phrase inserted between words, then the remaining phrases as one-line files."""
    generator = SyntheticExampleGenerator(
        [word for text, _ in excerpts for word in re.findall(r"\b[a-z]{3,10}\b", text)],
        seed,
    )
    augmented = []
    for text, file_kind in [*excerpts, *[("", None)] * (num_synthetic - len(excerpts))]:
        words = text.split(" ")
        insert_at = generator.random.randint(0, len(words))
        prefix, secret, suffix = generator.phrase()
        prefix = " ".join([*words[:insert_at], prefix])
        suffix = " ".join([suffix, *words[insert_at:]])
        augmented.append(
            (
                prefix + secret + suffix,
                [(len(prefix), len(prefix + secret))] * bool(secret),
                file_kind,
            )
        )

    texts = pa.array([text for text, _, _ in augmented])
    for (text, secrets, file_kind), matches, inferred_kind in zip(
        augmented, _find_pattern_matches(texts), classify_files(TextBatch(texts))
    ):
        regex_spans = [(value_start, end) for _, _, end, value_start in matches]
        yield TrainingExample(
            text,
            regex_spans + secrets,
            inferred_kind if file_kind is None else file_kind,
        )


def _find_pattern_matches(texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
    """Return each pattern's leftmost, non-overlapping matches, grouped by text.

    Each match is ``(start, index in SECRET_KINDS, end, value start)``.
    """
    matches_by_text = [[] for _ in range(len(texts))]
    for kind, pattern in enumerate(PATTERNS.values()):
        regex = re.compile(pattern.expression, re.ASCII)
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            for match in regex.finditer(texts[text_index].as_py()):
                if len(match[regex.groups]) >= pattern.shortest:
                    matches_by_text[text_index].append(
                        (match.start(), kind, match.end(), match.start(regex.groups))
                    )
    return matches_by_text


def _drop_covered_spans(
    spans: list[tuple[int, int, int]],
) -> Iterator[tuple[str, int, int]]:
    covered_until = 0
    for start, kind, end in sorted(spans):
        if SECRET_KINDS[kind] != LEARNED_KIND or end > covered_until:
            yield SECRET_KINDS[kind], start, end
        covered_until = max(covered_until, end)
