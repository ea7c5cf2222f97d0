"""Filter out documents whose text statistics are multivariate outliers for their language and source."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
    xxhash64,
)

from bankweave.llm.arrays import (
    lengths_to_bounds,
    combine,
    argsort_hashes,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from bankweave.llm.mcd import chi_square_quantile, fit_mcd, squared_distance
from bankweave.llm.tasks import apply_text_udf, struct_array, row_as_struct
from bankweave.llm.texts import (
    CONTINUATION_BYTES,
    WORD_BYTES,
    TextBatch,
    build_byte_mask,
    shingles,
)
from bankweave.operators.joins import join_lookup
from bankweave.workspace import MaterializedResult, materialize, store

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_capitals",
    "n_non_letters",
]

# Maps each feature's SQL expression to the variation that is tolerated even in a very uniform source. The log and
# arcsine square root transforms make lengths and proportions approximately normal.
FEATURE_TOLERANCES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.04,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
    "asin(sqrt(n_dup_line_words / n_words))": 0.12,
}

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for the two base rules, and the chi-square ``quantile`` used as the robust distance cutoff.

    Each minimum covariance determinant (MCD) estimate uses the fraction ``support`` of its group's texts and requires
    at least ``fewest_texts`` texts. A source with too few texts in a language falls back to that language's estimate,
    and a language with too few falls back to the corpus estimate.
    """

    fewest_words: int = 50
    most_repeated_percent: int = 50
    support: float = 0.75
    quantile: float = 0.9999
    fewest_texts: int = 50


def judge_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``distance`` and ``judged_by`` per row.

    Estimates are fitted on all distinct texts that pass the base rules. A null ``lang`` or ``source`` is treated as a
    regular value. Null and empty texts fail the base rules, and long texts are not truncated. If the whole corpus has
    too few texts, ``distance`` is null and only the base rules apply. Null ids and duplicate rows are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    stats_df = materialize(_compute_text_stats(docs, col("doc_id"), rule))
    scored_df = _apply_quality_rule(
        stats_df, _fit_estimates(stats_df, rule), rule, stats_df
    )
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance", "judged_by"
    )


def drop_low_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Return the input rows that pass ``judge_quality``. Statistics are computed twice to avoid shuffling the text."""
    stats_df = materialize(_compute_text_stats(docs, col("doc_id"), rule))
    scored_df = _apply_quality_rule(
        _compute_text_stats(docs, row_as_struct(docs), rule),
        _fit_estimates(stats_df, rule),
        rule,
        stats_df,
    )
    return scored_df.filter("kept").select("row.*")


def _compute_text_stats(
    docs: DataFrame, passthrough_col: Column, rule: QualityRule
) -> DataFrame:
    """Compute per-document statistics. ``groups`` holds the (language, source), language and corpus group keys."""
    counts = apply_text_udf(
        _count_text_features,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>",
        "text",
    )
    group_keys = array(
        *(
            xxhash64(to_json(array(*key_columns)))
            for key_columns in (["lang", "source"], ["lang"])
        ),
        lit(0),
    )
    counts_df = docs.select(
        passthrough_col,
        group_keys.alias("groups"),
        xxhash64("text").alias("text_hash"),
        inline(array(counts)),
    )
    base_failed_expr = f"n_words < {max(rule.fewest_words, 1)} OR 100 * n_repeat_words > {rule.most_repeated_percent} * n_words"
    return counts_df.withColumns(
        {"origin": col("groups")[0], "base_failed": expr(base_failed_expr)}
    )


def _feature_vector() -> Column:
    return expr(f"if(base_failed, NULL, array({', '.join(FEATURE_TOLERANCES)}))").alias(
        "vector"
    )


def _fit_estimates(stats_df: DataFrame, rule: QualityRule) -> MaterializedResult:
    """Fit MCD estimates and return, for each ``origin``, that of its most specific group with enough texts."""
    texts = (
        stats_df.filter("NOT base_failed")
        .select("groups", "text_hash", "base_failed", *COUNT_COLUMNS)
        .distinct()
    )
    vectors = materialize(texts.select("groups", _feature_vector())).select(
        explode("groups").alias("group"), "vector"
    )
    eligible_groups = store(
        vectors.groupBy("group").count().filter(col("count") >= rule.fewest_texts)
    )
    estimates = fit_mcd(
        join_lookup(vectors, eligible_groups, ["group"], "left_semi"),
        list(FEATURE_TOLERANCES.values()),
        rule.support,
    )

    candidate_groups = (
        stats_df.select("origin", "groups")
        .distinct()
        .select("origin", posexplode("groups").alias("width", "group"))
    )
    estimates_by_origin = join_lookup(candidate_groups, estimates, ["group"]).groupBy(
        "origin"
    )
    group_level = lit(["source", "language", "corpus"])[F.min("width")]
    return store(
        estimates_by_origin.agg(
            min_by("estimate", "width").alias("estimate"),
            group_level.alias("judged_by"),
        )
    )


def _apply_quality_rule(
    df: DataFrame, estimates: MaterializedResult, rule: QualityRule, stats_df: DataFrame
) -> DataFrame:
    max_distance = chi_square_quantile(rule.quantile, len(FEATURE_TOLERANCES)) ** 0.5
    return (
        join_lookup(
            df.select("*", _feature_vector()),
            estimates,
            ["origin"],
            "left",
            keys_as_in=stats_df,
        )
        .withColumn("distance", sqrt(squared_distance(len(FEATURE_TOLERANCES))))
        .withColumn(
            "kept", ~col("base_failed") & (coalesce("distance", lit(0)) <= max_distance)
        )
    )


def _count_text_features(texts: pa.Array) -> pa.Array:
    batch = TextBatch(texts)
    words = batch.runs(WORD_BYTES)
    lines = batch.lines()

    shingle_hashes, shingle_bounds = shingles(
        batch.hashes(words), words.bounds, _WINDOW_WORDS
    )
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(shingle_bounds))[
        np.concatenate(_find_repeats(shingle_hashes, shingle_bounds))
    ]
    in_repeat = np.zeros(len(words.starts), bool)
    for offset in range(_WINDOW_WORDS):
        in_repeat[repeat_starts + offset] = True

    words_per_line = np.diff(
        np.searchsorted(words.starts, lengths_to_bounds(lines.ends - lines.starts + 1))
    )
    _, dup_lines = _find_repeats(batch.hashes(lines), lines.bounds)
    dup_line_words = np.zeros_like(words_per_line)
    dup_line_words[dup_lines] = words_per_line[dup_lines]

    return struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(words.ends - words.starts, words.bounds)
        - batch.count(CONTINUATION_BYTES),
        n_symbols=batch.count(build_byte_mask(SYMBOLS)),
        n_dup_lines=segment_sums(dup_line_words > 0, lines.bounds),
        n_repeat_words=segment_sums(in_repeat, words.bounds),
        n_dup_line_words=segment_sums(dup_line_words, lines.bounds),
        n_capitals=batch.count(build_byte_mask(string.ascii_uppercase)),
        n_non_letters=batch.count(build_byte_mask(string.digits + string.punctuation)),
    )


def _find_repeats(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions with a later duplicate in the same text, and the positions with an earlier one."""
    keys = combine([hashes, bounds_to_segment_ids(bounds).view(np.uint64)])
    order = argsort_hashes(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_indices], order[duplicate_indices + 1]
