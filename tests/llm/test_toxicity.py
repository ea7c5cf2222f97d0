"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankweave.llm.queries import read_corpus_table, toxicity_scores
from bankweave.llm.toxicity import (
    _sample_training_examples,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["grumph", "snarb", "blög", "fnord"]
LABELS_SCHEMA = "doc_id long, toxic int"


def best_segments(scores, start, end):
    """Find all maximal segments by brute force: take the highest-scoring one (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, best_start, best_end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *best_segments(scores, start, best_start),
        (best_start, best_end - 1, score),
        *best_segments(scores, best_end, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = enumerate(pairwise(accumulate(scores, initial=0)))
    actual = find_maximal_segments(
        (index, before, after)
        for index, (before, after) in prefix_sums
        if after > before
    )
    assert actual == best_segments(scores, 0, len(scores))


def test_query_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    labels = {
        row.doc_id: row.toxic
        for row in read_corpus_table(
            spark, str(data_root / "sf0.1"), "labels"
        ).collect()
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, toxic in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    results = [
        row
        for row in toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in labels
    ]
    assert {row.doc_id for row in results if row.held_out} == held_out
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in results if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 30 * confusion_matrix[0, 1]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which a third of the texts are near-duplicates of one toxic text."""
    rng = Random(0)
    texts = [
        generate_text(n, 80) + " " + " ".join(rng.sample(INSULTS, 2)) * (n % 4 == 0)
        for n in range(200)
    ]
    texts += [f"{generate_text(999, 200)} grumph snarb {n}" for n in range(100)]
    labels = [(n, int(n % 4 == 0 or n >= 200)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (4, 1),
        (-5, 1),
    ]
    return train_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grumph, you SNARB fnord", "blög and fnord grumph"]
    text = f"😀 {generate_text(1_000, 5_000)} {passages[0]}! {generate_text(1_001, 5_000)} {passages[1]}"
    result = score_toxicity(documents(spark, [text]), model).first()
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages and result.score > 0.7


def test_benign_words_from_duplicated_toxic_text_score_low(spark, model):
    assert (
        score_toxicity(documents(spark, [generate_text(999, 200)]), model).first().score
        < 0.1
    )


def test_training_sample_drops_near_duplicates_but_keeps_texts_sharing_a_passage(spark):
    texts = [
        f"{generate_text(700, 100)}\n{generate_text(n, 40)}" for n in range(30)
    ] + [generate_text(701, 300)]
    duplicates = [*texts, f"{texts[-1]} edited"]
    docs = documents(spark, [*texts, *duplicates, texts[0]])
    last_doc_id = len(texts) + len(duplicates)
    labels = spark.createDataFrame(
        [(n, int(n == last_doc_id)) for n in range(last_doc_id + 1)], LABELS_SCHEMA
    )
    sampled = Counter(
        (row.text, row.toxic)
        for row in _sample_training_examples(docs, labels, 1_000).collect()
    )
    assert sampled == Counter([*((text, False) for text in texts), (texts[0], True)])


def test_same_passage_scores_lower_in_longer_text(spark, model):
    docs = documents(
        spark,
        [
            f"grumph snarb fnord {generate_text(1_000, num_words)}"
            for num_words in (10, 10_000)
        ],
    )
    short, long = sorted(score_toxicity(docs, model).collect())
    assert (
        short.score > long.score
        and short.passages[0].p_value < long.passages[0].p_value
    )


def test_edge_case_rows(spark, odd_docs, model):
    results = score_toxicity(odd_docs, model).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 0.1 and not row.passages for row in results)

    edge_case_model = train_toxicity_model(
        odd_docs, spark.createDataFrame([(n, n % 2) for n in range(10)], LABELS_SCHEMA)
    )
    assert all(
        0 < row.score < 1 for row in score_toxicity(odd_docs, edge_case_model).collect()
    )


def test_empty_tables(spark, odd_docs, no_docs):
    empty_model = train_toxicity_model(
        no_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(no_docs, empty_model).collect() == []
    assert {row.score for row in score_toxicity(odd_docs, empty_model).collect()} == {
        0.5
    }
