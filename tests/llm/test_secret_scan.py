"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from bankweave.llm.crf import ChainCrf, Lattice
from bankweave.llm.queries import read_corpus_table, secret_spans
from bankweave.llm.secret_scan import (
    find_secrets,
    scan_texts,
    train_secret_tagger,
    generate_training_examples,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SYNTHETIC_TEXTS = [
    None,
    'é😀 PassWord\' : "abc.de" token=short ApiKey=secret=abcdef',
    "secret:x token = " + "0123456789abcdef" * 2 + " " + "a" * 23,
    "api_key=AKIA"
    + "MADEUP00" * 2
    + " AKIA"
    + "X" * 15
    + " toKen\n=abcdefgh toKen=abcdefgh",
    generate_text(1, 30_000) + " passwd=the-very-end",
]


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return train_secret_tagger(read_corpus_table(spark, corpus_dir))


def test_query_matches_reference_regex_spans(spark, corpus, tmp_path):
    texts = [*SYNTHETIC_TEXTS, *(row.text for row in corpus)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        expected = reference_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == expected
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in REFERENCE_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
    assert sum(row.n_learned for row in rows[len(SYNTHETIC_TEXTS) :]) <= 2


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(tagger):
    texts = ["é😀 token = '" + "0a" * 12 + "'", "password=abcde"]
    spans_per_text = scan_texts(pa.array(texts), tagger).to_pylist()
    regex_spans = [
        [tuple(span.values()) for span in spans if span["kind"] != "learned"]
        for spans in spans_per_text
    ]
    assert regex_spans == [[("assign", 3, 36), ("hex", 12, 36)], []]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 8, 9, 13])
    crf, features = ChainCrf(3, [13]), [np.arange(13)]
    crf.transitions, crf.weights = rng.normal(size=(3, 3)), [rng.normal(size=(13, 3))]

    expected_labels = []
    expected_marginals = np.zeros((3, 13))
    for start, end in pairwise(bounds):
        scores = {
            path: sum(
                crf.weights[0][i, label] + crf.transitions[prev_label, label]
                for i, (prev_label, label) in enumerate(pairwise((0, *path)), start)
            )
            for path in product(range(3), repeat=end - start)
        }
        expected_labels += max(scores, key=scores.get)
        normalizer = np.exp(list(scores.values())).sum()
        for path, score in scores.items():
            expected_marginals[list(path), range(start, end)] += (
                np.exp(score) / normalizer
            )

    lattice = Lattice(bounds)
    assert crf.viterbi(features, bounds).tolist() == expected_labels
    assert crf.marginals(crf.emissions([lattice.order]), lattice)[0] == pytest.approx(
        expected_marginals[:, lattice.order]
    )


def test_tagger_has_high_precision_and_recall_on_held_out_secrets(tagger):
    examples = list(
        generate_training_examples(
            [(generate_text(n, 25), 0) for n in range(400)], 600, seed=1
        )
    )
    expected_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.secrets
    }
    predicted_spans = set(
        tagger.spans(pa.array([example.text for example in examples]))
    )
    assert len(expected_spans & predicted_spans) > 0.93 * max(
        len(expected_spans), len(predicted_spans)
    )


@pytest.mark.parametrize(
    "text, secret",
    [
        ("clone it with {} and run it", "ghp_x9TfQ2mLw7ZrK4vB8nYc1HsD5gJe3PaU6oWi"),
        ("Authorization: Bearer {}", "Zm9v8Qk2+Lr7/Xw3Tn5YhB1cD4eFg6JkM0pS9uVa=="),
        ("DATABASE=postgres://app:{}@db.example.org", "Tr4vq9LmZ2x"),
        ("é\ndb_pwd = '{}'\nport = 5432", "Winter2031"),
        (
            "request {}4f1c2a9e-77b0-4c1d-9e3a-5d2f8b6a0c11 took 1200 ms in readSettingsFile",
            "",
        ),
        (
            "Keep your password safe{}, says ann.42@mail.example.com from 192.0.2.17.",
            "",
        ),
    ],
)
def test_tagger_finds_secrets_missed_by_regexes_without_false_positives(
    tagger, text, secret
):
    text = text.format(secret)
    (spans,) = scan_texts(pa.array([text]), tagger).to_pylist()
    assert [(span["kind"], text[span["start"] : span["end"]]) for span in spans] == [
        ("learned", secret)
    ] * bool(secret)


def test_edge_case_rows(odd_docs):
    rows = find_secrets(odd_docs, train_secret_tagger(odd_docs)).collect()
    assert sorted((row.doc_id for row in rows), key=repr) == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=repr
    )
    assert not any(row.secrets for row in rows)


def test_empty_input_and_blank_texts(no_docs):
    tagger = train_secret_tagger(no_docs)
    assert find_secrets(no_docs, tagger).collect() == []
    assert scan_texts(pa.array(["", " \n"]), tagger).to_pylist() == [[], []]
