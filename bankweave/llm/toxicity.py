"""Score toxicity by finding the passages with the highest sum of word log-odds.

Each word is assigned its log-odds of occurring in toxic texts, smoothed by an informative Dirichlet prior (Monroe et
al., 2008). A linear-time scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, ISMB 1999). In clean text
of ``n`` words, the expected number of segments scoring at least ``s`` is about ``K n exp(-λ s)`` (Karlin and Altschul,
PNAS 1990), which corrects for chance matches in long documents. A passage is significant when that number is small, and
logistic calibration converts the total evidence from significant passages into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)

from bankweave.llm.arrays import (
    HashIndex,
    lengths_to_bounds,
    combine,
    distinct,
    bounds_to_segment_ids,
    permutation_multipliers,
    find_run_starts,
)
from bankweave.llm.tasks import (
    WorkerCache,
    bounded_sample,
    document_key,
    find_first_occurrences,
    apply_text_udf,
    struct_array,
    deterministic_uniform,
    to_valid_text,
)
from bankweave.llm.texts import shingles, extract_terms
from bankweave.operators.joins import join_lookup
from bankweave.workspace import materialize, store

# Probability that a clean text of any length contains a significant passage (the false positive rate).
SIGNIFICANCE_LEVEL = 0.1

_NUM_FOLDS = 4
_COPY_MARKS, _COPY_SHINGLE_WORDS = 4, 5
# Minimum Jaccard similarity between shingle sets for two texts to be near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.8
# The prior is one pseudocount per word plus this fraction of the corpus counts, with the same word rates in both classes.
_PRIOR_FRACTION = 0.01
# Below this log-likelihood ratio statistic, a word's association with a class is treated as noise.
_MIN_G_STATISTIC = 12.0
# Subtracted from every word's score to give clean text a negative drift and keep passages short.
_WORD_PENALTY = 0.05
# Log-odds are quantized to multiples of this value so that sums are exact in any order.
_SCORE_RESOLUTION = 2.0**-10
_SEGMENTS_SCHEMA = "struct<n_words: long, segments: array<struct<start: long, end: long, log_odds: double>>>"


class Lexicon(NamedTuple):
    """Sorted word hashes and their log-odds, with one row of log-odds per lexicon variant."""

    words: np.ndarray
    log_odds: np.ndarray


class ExtremeValueParams(NamedTuple):
    """Karlin-Altschul parameters: ``log_rate`` is the logarithm of ``K``, and ``decay`` is ``λ``."""

    log_rate: float
    decay: float


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ExtremeValueParams
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labeled_docs: int = 500_000,
    max_vocab_size: int = 200_000,
) -> ToxicityModel:
    """Train a model on the texts of up to ``max_labeled_docs`` ids, sampled by hash from ``labels(doc_id, toxic)``.

    The lexicon keeps up to ``max_vocab_size`` of the most discriminative words. Label rows containing nulls are ignored,
    an id with conflicting labels is treated as toxic, and exact and near-duplicates count once. Calibration uses
    out-of-fold scores. With no labels, every text scores 0.5.
    """
    examples_df = _sample_training_examples(docs, labels, max_labeled_docs)
    lexicon = _learn_lexicon(examples_df, max_vocab_size)
    out_of_fold_df = materialize(
        examples_df.select(
            "toxic", _scan_segments(docs, lexicon, col("fold")).alias("found")
        ).select("toxic", "found.*")
    )
    null_params = _fit_extreme_values(out_of_fold_df.filter("NOT toxic"))
    grouped_by_evidence = _with_passages(out_of_fold_df, null_params).groupBy(
        F.round(log1p("evidence"), 2)
    )
    bins = np.array(
        sorted(grouped_by_evidence.agg(count("*"), count_if("toxic")).collect()), float
    ).reshape(-1, 3)
    return ToxicityModel(
        lexicon._replace(log_odds=lexicon.log_odds[_NUM_FOLDS:]),
        null_params,
        *_fit_logistic(*bins.T),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` for each row.

    Each row is scored independently on its full text. A passage has a ``start`` and an exclusive ``end`` in code points,
    its ``log_odds`` and a ``p_value``. Null and empty texts have no passages and get the lowest score. Null ids and
    duplicate rows are passed through, other columns are ignored, and empty input produces empty output.
    """
    segments_df = docs.select(
        "doc_id", _scan_segments(docs, model.lexicon, lit(0)).alias("found")
    ).select("doc_id", "found.*")
    score = 1 / (1 + exp(-model.intercept - model.slope * log1p("evidence")))
    return _with_passages(segments_df, model.chance).select(
        "doc_id", score.alias("score"), "passages"
    )


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return ``(first position, last position, score)`` for each maximal-scoring segment (Ruzzo-Tompa algorithm).

    ``positive_steps`` holds each position with a positive score, along with the cumulative score before and after it.
    Each segment stores a back pointer to the latest segment that starts at a lower cumulative score, which keeps the
    scan linear.
    """
    segments = []
    for last, start_total, end_total in positive_steps:
        first = last
        while True:
            predecessor = len(segments) - 1
            while predecessor >= 0 and segments[predecessor][2] >= start_total:
                predecessor = segments[predecessor][4]
            if predecessor < 0 or segments[predecessor][3] >= end_total:
                break
            first, _, start_total, *_ = segments[predecessor]
            del segments[predecessor:]
        segments.append((first, last, start_total, end_total, predecessor))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in segments
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labeled_docs: int
) -> DataFrame:
    """Sample ``text``, ``toxic`` and ``fold``, dropping near-duplicates of earlier texts with the same label."""
    resolved_labels = store(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    )
    sampled_labels_df = bounded_sample(
        resolved_labels.table,
        resolved_labels.row_count,
        max_labeled_docs,
        deterministic_uniform("doc_id"),
    )
    sampled_docs_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    keyed_df = sampled_docs_df.select(document_key().alias("key"), "text", "toxic")
    deduplicated_df = keyed_df.join(
        broadcast(materialize(_find_near_duplicates(keyed_df))), "key", "left_anti"
    )
    return deduplicated_df.withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))


def _find_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return the ``key`` of each near-duplicate of an earlier text with the same label.

    For each signature value, the candidate match is the first text with the same value and label. Candidate pairs are
    then verified by exact Jaccard similarity.
    """
    signatures_df = texts.select(
        "key",
        "toxic",
        posexplode(
            apply_text_udf(_compute_minhash_signatures, "array<long>", "text")
        ).alias("number", "mark"),
    )
    buckets_df = materialize(
        signatures_df.select("key", xxhash64("toxic", "number", "mark").alias("hash"))
    )
    candidate_pairs_df = materialize(find_first_occurrences(buckets_df).distinct())
    earlier_df = texts.select(
        col("key").alias("earlier"), to_valid_text("text").alias("earlier_text")
    )
    candidate_texts_df = earlier_df.join(
        broadcast(candidate_pairs_df.select("earlier").distinct()), "earlier"
    ).distinct()
    # The sample size bounds the pairs, so they are safe to broadcast. Only texts in a candidate pair are shuffled.
    text_pairs_df = join_lookup(
        texts.join(broadcast(candidate_pairs_df), "key"),
        candidate_texts_df,
        ["earlier"],
        keys_as_in=candidate_pairs_df,
    )
    return text_pairs_df.filter(
        apply_text_udf(_compute_similarities, "double", "text", col("earlier_text"))
        >= _NEAR_DUPLICATE_THRESHOLD
    ).select("key")


def _extract_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and their per-text bounds. Short texts are padded so that each has at least one shingle."""
    batch, terms = extract_terms(texts)
    padding = np.maximum(_COPY_SHINGLE_WORDS - np.diff(terms.bounds), 0)
    word_hashes = np.insert(
        batch.hashes(terms), np.repeat(terms.bounds[1:], padding), 0
    )
    return shingles(
        word_hashes, terms.bounds + lengths_to_bounds(padding), _COPY_SHINGLE_WORDS
    )


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash values, followed by their combined hash and a hash of all its shingles.

    The two extra hashes are needed because any individual MinHash value can come from shared boilerplate.
    """
    hashes, bounds = _extract_shingles(texts)
    minhashes = [
        np.minimum.reduceat(hashes * multiplier, bounds[:-1])
        for multiplier in permutation_multipliers(_COPY_MARKS)
    ]
    signatures = [*minhashes, combine(minhashes), np.add.reduceat(hashes, bounds[:-1])]
    return pa.array(list(np.stack(signatures, axis=1).view(np.int64)))


def _compute_similarities(texts: pa.Array, others: pa.Array) -> pa.Array:
    def jaccard_similarity(text: str, other: str) -> float:
        if text == other:
            return 1.0
        hashes, bounds = _extract_shingles(pa.array([text, other]))
        left, right = (set(part.tolist()) for part in np.split(hashes, bounds[1:2]))
        return len(left & right) / len(left | right)

    return pa.array(
        [
            jaccard_similarity(text.as_py(), other.as_py())
            for text, other in zip(texts, others)
        ],
        pa.float64(),
    )


def _distinct_word_hashes(texts: pa.Array) -> pa.Array:
    batch, terms = extract_terms(texts)
    word_hashes = batch.hashes(terms)
    first_indices = np.sort(
        distinct(
            combine([word_hashes, bounds_to_segment_ids(terms.bounds).view(np.uint64)])
        )[0]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, terms.bounds).astype(np.int32),
        word_hashes[first_indices].view(np.int64),
    )


def _learn_lexicon(examples_df: DataFrame, max_vocab_size: int) -> Lexicon:
    """Learn word log-odds from document frequencies. Variant ``i`` holds out fold ``i``; the last uses all folds."""
    variants = range(_NUM_FOLDS + 1)
    class_filters = {"toxic": "toxic", "clean": "NOT toxic"}
    count_exprs = {
        f"{name}_{i}": f"count_if({predicate} AND fold <> {i})"
        for name, predicate in class_filters.items()
        for i in variants
    }
    occurrences_df = examples_df.select(
        "toxic",
        "fold",
        explode(apply_text_udf(_distinct_word_hashes, "array<long>", "text")).alias(
            "word"
        ),
    )
    word_counts = store(
        occurrences_df.groupBy("word").agg(
            *(expr(count_expr).alias(name) for name, count_expr in count_exprs.items())
        ),
        **{name: F.sum(name) for name in count_exprs},
    )

    def compute_word_stats(variant: int) -> tuple[Column, Column]:
        """Return the G statistic of a word's class association and its log-odds (zero if not significant)."""
        class_counts = [col(f"{name}_{variant}") for name in class_filters]
        class_totals = [
            (word_counts.measures[f"{name}_{variant}"] or 0) + 1
            for name in class_filters
        ]
        g_statistic, logits = lit(0.0), []
        for observed, class_total in zip(class_counts, class_totals):
            class_fraction = class_total / sum(class_totals)
            expected = (class_counts[0] + class_counts[1]) * class_fraction
            g_statistic += when(
                observed > 0, 2 * observed * F.log(observed / expected)
            ).otherwise(0)
            smoothed = observed + class_fraction + _PRIOR_FRACTION * expected
            logits.append(
                F.log(
                    smoothed
                    / (
                        class_total
                        + class_fraction * word_counts.row_count
                        + _PRIOR_FRACTION * class_total
                        - smoothed
                    )
                )
            )
        return g_statistic, when(
            g_statistic >= _MIN_G_STATISTIC, logits[0] - logits[1]
        ).otherwise(0)

    g_statistics, log_odds = zip(*map(compute_word_stats, variants))
    word_stats_df = word_counts.table.select(
        "word",
        greatest(*g_statistics).alias("statistic"),
        array(*log_odds).alias("log_odds"),
    )
    top_words = (
        word_stats_df.filter(col("statistic") >= _MIN_G_STATISTIC)
        .orderBy(desc("statistic"), "word")
        .limit(max_vocab_size)
        .toArrow()
    )
    word_hashes = top_words["word"].to_numpy().view(np.uint64)
    weights = np.array(top_words["log_odds"].to_pylist()).reshape(-1, len(variants))
    return Lexicon(np.sort(word_hashes), weights[np.argsort(word_hashes)].T)


def _scan_segments(docs: DataFrame, lexicon: Lexicon, variant: Column) -> Column:
    scanner_cache = WorkerCache(docs.sparkSession, _SegmentScanner, lexicon)
    return apply_text_udf(
        lambda texts, variants: scanner_cache.get().scan(texts, variants.to_numpy()),
        _SEGMENTS_SCHEMA,
        "text",
        variant,
    )


class _SegmentScanner:
    def __init__(self, lexicon: Lexicon):
        self._words = HashIndex(lexicon.words)
        self._scores = (
            np.rint(
                (np.pad(lexicon.log_odds, [(0, 0), (0, 1)]) - _WORD_PENALTY)
                / _SCORE_RESOLUTION
            )
            * _SCORE_RESOLUTION
        )

    def scan(self, texts: pa.Array, variants: np.ndarray) -> pa.Array:
        batch, terms = extract_terms(texts)
        text_indices = bounds_to_segment_ids(terms.bounds)
        scores = self._scores[
            variants[text_indices], self._words.find(batch.hashes(terms))
        ]
        totals = np.cumsum(scores)
        positive_indices = np.flatnonzero(scores > 0)
        positive_steps = list(
            zip(
                positive_indices.tolist(),
                (totals[positive_indices] - scores[positive_indices]).tolist(),
                totals[positive_indices].tolist(),
            )
        )
        step_bounds = [
            *find_run_starts(text_indices[positive_indices]).tolist(),
            len(positive_steps),
        ]
        maximal_segments = [
            segment
            for start, end in zip(step_bounds, step_bounds[1:])
            for segment in find_maximal_segments(positive_steps[start:end])
        ]

        first_terms, last_terms = (
            np.array([segment[:2] for segment in maximal_segments], np.int64)
            .reshape(-1, 2)
            .T
        )
        starts, ends = batch.code_points(
            np.stack([terms.starts[first_terms], terms.ends[last_terms]])
        )
        segments = struct_array(
            start=starts,
            end=ends,
            log_odds=np.array([segment[2] for segment in maximal_segments], float),
        )
        bounds = np.searchsorted(first_terms, terms.bounds).astype(np.int32)
        return struct_array(
            n_words=np.diff(terms.bounds),
            segments=pa.ListArray.from_arrays(bounds, segments),
        )


def _fit_extreme_values(clean_df: DataFrame) -> ExtremeValueParams:
    """Fit an exponential tail to the clean segment scores near or above significance (peaks-over-threshold method).

    One pseudo-observation with decay 1, the value for exact log-odds, regularizes the fit when there are few peaks.
    """
    text_count, word_count = clean_df.agg(count("*"), F.sum("n_words")).first()
    scores_df = clean_df.select(explode("segments.log_odds").alias("height"))
    histogram_df = scores_df.groupBy(F.round(log1p("height"), 2)).agg(
        count("*"), F.sum("height"), F.max("height")
    )
    _, counts, sums, maxima = (
        np.array(sorted(histogram_df.collect(), reverse=True), float).reshape(-1, 4).T
    )
    tail_mask = np.cumsum(counts) <= 2 * SIGNIFICANCE_LEVEL * text_count
    threshold = maxima[~tail_mask].max(initial=0)
    peak_count = counts[tail_mask].sum()
    decay = (peak_count + 1) / (sums[tail_mask].sum() - threshold * peak_count + 1)
    return ExtremeValueParams(
        log((peak_count + 1) / ((word_count or 0) + 1)) + float(decay * threshold),
        float(decay),
    )


def _with_passages(
    segments_df: DataFrame, null_params: ExtremeValueParams
) -> DataFrame:
    """Add the columns ``passages`` (the significant segments) and ``evidence`` (the sum of their normalized scores)."""

    def normalize_score(segment: Column) -> Column:
        return (
            null_params.decay * segment["log_odds"]
            - null_params.log_rate
            - F.log("n_words")
        )

    scored_segments = transform(
        "segments",
        lambda segment: segment.withField(
            "p_value", -expm1(-exp(-normalize_score(segment)))
        ),
    )
    passages_df = segments_df.withColumn(
        "passages",
        F.filter(
            scored_segments, lambda segment: segment["p_value"] <= SIGNIFICANCE_LEVEL
        ),
    )
    return passages_df.withColumn(
        "evidence",
        aggregate(
            "passages", lit(0.0), lambda acc, passage: acc + normalize_score(passage)
        ),
    )


def _fit_logistic(
    log_evidence: np.ndarray, texts: np.ndarray, toxic_counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression by Newton's method and return its intercept and slope.

    ``texts`` and ``toxic_counts`` are the total and toxic text counts per bin. A small L2 penalty keeps the coefficients
    finite when the classes are perfectly separable.
    """
    design_matrix = np.stack([np.ones_like(log_evidence), log_evidence])
    weights = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-weights @ design_matrix))
        hessian = (
            design_matrix * texts * probabilities * (1 - probabilities)
        ) @ design_matrix.T + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian,
            design_matrix @ (toxic_counts - texts * probabilities)
            - l2_penalty * weights,
        )
    return weights.tolist()
