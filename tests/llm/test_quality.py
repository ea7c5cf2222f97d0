from collections import Counter

import numpy as np
import pytest

from bankweave.llm.mcd import chi_square_quantile, fit_mcd
from bankweave.llm.quality import QualityRule, drop_low_quality, judge_quality
from bankweave.llm.queries import quality_verdicts, read_corpus_table
from bankweave.workspace import materialize
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_query_matches_reference_statistics_and_agrees_with_labels(
    spark, corpus_dir, corpus
):
    verdicts = quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(
        verdicts.select(range(7)),
        [(row.doc_id, *reference_statistics(row.text)) for row in corpus],
    )

    is_high_quality = {
        row.doc_id: row.quality == 1
        for row in read_corpus_table(spark, corpus_dir, "labels").collect()
    }
    outcomes = Counter(
        (row["base_failed"], is_high_quality.get(row["doc_id"]), row["kept"])
        for row in verdicts.to_pylist()
    )
    assert not any(failed and kept for failed, _, kept in outcomes)
    assert outcomes[False, True, False] <= 0.01 * outcomes[False, True, True]
    assert outcomes[False, False, True] < 0.05 * outcomes[False, False, False]


def test_mcd_ignores_outlier_cluster_and_matches_exact_concentration_steps(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 4_000),
            rng.normal([3, -3], 0.2, (800, 2)),
        ]
    )
    rows = [
        (group, (point + 10 * group).tolist()) for group in (0, 1) for point in points
    ]
    estimates = dict(
        fit_mcd(
            materialize(
                spark.createDataFrame(rows, "group long, vector array<double>")
            ),
            [0.01] * 2,
        ).collect()
    )

    inliers = points[:3_600]
    for _ in range(30):
        centered = points - inliers.mean(axis=0)
        inliers = points[
            np.argsort(
                (centered @ np.linalg.inv(np.cov(inliers.T)) * centered).sum(axis=1)
            )[:3_600]
        ]
    consistency_factor = 0.75 / (0.75 + 0.25 * np.log(0.25))
    for group in (0, 1):
        whitening = np.reshape(estimates[group].whitening, (2, 2))
        assert estimates[group].center == pytest.approx(
            inliers.mean(axis=0) + 10 * group, abs=0.02
        )
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            consistency_factor * np.cov(inliers.T), rel=0.03
        )


def test_detects_outliers_per_source_with_language_and_corpus_fallback(spark):
    rows = [(n, generate_text(n, 200), "en", None) for n in range(30)]
    rows += [
        (n, generate_text(n, 200).upper(), "en", "telegrams") for n in range(30, 42)
    ]
    rows += [
        (n, generate_text(0, 200).replace(" ", " | "), "en", None)
        for n in range(100, 200)
    ]
    rows += [
        (50, generate_text(50, 200).upper(), "en", None),
        (51, generate_text(51, 200), "en", "telegrams"),
    ]
    rows += [
        (52, generate_text(52, 200), "en", "tiny"),
        (53, generate_text(53, 200), None, "tiny"),
    ]
    verdicts = judge_quality(
        documents(spark, rows), QualityRule(fewest_texts=12)
    ).collect()
    assert {row.doc_id for row in verdicts if not row.kept} == {
        50,
        51,
        *range(100, 200),
    }
    assert {
        row.doc_id: row.judged_by for row in verdicts if row.judged_by != "source"
    } == {52: "language", 53: "corpus"}


def test_edge_case_rows_in_corpus_too_small_to_fit_mcd(odd_docs):
    verdicts_df = judge_quality(odd_docs)
    expected = [
        (row[0], *(stats := reference_statistics(row[1])), not stats[-1], None)
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        verdicts_df.select(*verdicts_df.columns[:6], "base_failed", "kept", "distance"),
        expected,
    )

    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df,
        [row for row in rows_of(odd_docs) if not reference_statistics(row[1])[-1]],
    )


def test_empty_input(no_docs):
    assert judge_quality(no_docs).collect() == []


@pytest.mark.parametrize(
    "share, freedom, tabulated", [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.975, 6, 14.449)]
)
def test_chi_square_quantiles(share, freedom, tabulated):
    assert chi_square_quantile(share, freedom) == pytest.approx(tabulated, abs=1e-3)
