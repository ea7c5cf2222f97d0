import zlib
from collections import Counter, defaultdict
from math import log10

import pytest

from bankweave.llm.language_model import (
    FALLBACK_DISCOUNTS,
    score_documents,
    train_language_model,
)
from bankweave.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)

BEGIN, END = " begin", " end"


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = [0, *self._estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    @staticmethod
    def _estimate(count_of_counts):
        if not all(count_of_counts[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = [
            1 - 2 * y * count_of_counts[2] / count_of_counts[1],
            2 - 3 * y * count_of_counts[3] / count_of_counts[2],
            3 - 4 * y * count_of_counts[4] / count_of_counts[3],
        ]
        return [
            estimate if estimate > 0 else fallback
            for estimate, fallback in zip(estimates, FALLBACK_DISCOUNTS)
        ]

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + tokenize(text)
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if ngram[:-1] not in self.masses:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def score(self, text):
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(n, 300) for n in range(20)], 3)
    for context in [(BEGIN, BEGIN), ("ba", "do"), ("unseen", "ba"), ("ba", "unseen")]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "unseen"]
        ) == pytest.approx(1)


def test_query_matches_reference_model_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, corpus
):
    held_out_ids = {
        row.doc_id for row in corpus if zlib.crc32(str(row.doc_id).encode()) % 7 == 2
    }
    training_texts = [row.text for row in corpus if row.doc_id not in held_out_ids]
    model = ReferenceKneserNey(training_texts, 3)
    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    total = token_counts.total()

    results = sorted(language_model_scores(spark, corpus_dir).collect())
    for result, (doc_id, text, *_) in zip(results, sorted(corpus), strict=True):
        counts = [token_counts[token] for token in tokenize(text)]
        assert result[:5] == (
            doc_id,
            doc_id in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert result.base_score == pytest.approx(
            sum(
                log10((count + 1) / (total + len(token_counts) + 1)) for count in counts
            )
        )
        assert result.score == pytest.approx(model.score(text), rel=1e-9)
    assert sum(row.score - row.base_score for row in results if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_matches_reference_for_each_ngram_order(spark, order):
    texts = [
        generate_text(n % 3 and n, 150) + " very common pair" * 5 for n in range(40)
    ]
    model = train_language_model(documents(spark, texts[:30]), order, shard_bytes=2_000)
    assert model.vocabulary.shard_bits >= 4
    scores = [
        row.score
        for row in sorted(score_documents(documents(spark, texts), model).collect())
    ]
    assert scores == pytest.approx(
        list(map(ReferenceKneserNey(texts[:30], order).score, texts)), rel=1e-9
    )


def test_edge_case_rows(odd_docs):
    reference_model = ReferenceKneserNey([row[1] for row in EDGE_CASE_ROWS], 3)
    results = score_documents(odd_docs, train_language_model(odd_docs)).collect()
    expected = [
        (row[0], len(tokenize(row[1])), round(reference_model.score(row[1]), 4))
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, round(row.score, 4)) for row in results
    ) == Counter(expected)


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, no_docs):
    model = train_language_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert tuple(score_documents(documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_training_rejects_existing_output_directory(no_docs, tmp_path):
    with pytest.raises(FileExistsError):
        train_language_model(no_docs, folder=str(tmp_path))
