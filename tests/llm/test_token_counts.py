import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bankweave.llm.queries import (
    COUNTING_TOKENIZER,
    document_token_counts,
    tokenizer_path,
)
from bankweave.llm.token_counts import (
    count_tokens,
    prefix_scan,
    read_piece_scores,
    token_counts,
)
from bankweave.llm.transducer import CountingTransducer
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def transducer(path):
    return CountingTransducer(read_piece_scores(path))


def reference_token_counts(tokenizer, rows):
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text, *_ in rows
    ]


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus, library):
    expected = [
        (*row, row[2] > 4096) for row in reference_token_counts(library, corpus)
    ]
    assert {row[3] for row in expected} == {True, False}
    assert_same_rows(document_token_counts(spark, corpus_dir), expected)


fragments = (
    st.integers(259, 31_999)
    | st.characters(codec="utf-8")
    | st.sampled_from([*" ▁a=-.\r\n\0", "ab", "<s>"])
)
repeated_fragments = st.lists(
    st.tuples(fragments, st.sampled_from([1, 1, 1, 2, 3, 17, 45])), max_size=12
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(repeated_fragments, min_size=1, max_size=4),
    st.sampled_from([(3, 1), (7, 4), (32, 32)]),
)
def test_token_counts_are_exact_for_any_chunk_length(
    transducer, library, text_specs, chunk_lengths
):
    texts = [
        "".join(
            (library.id_to_piece(fragment) if isinstance(fragment, int) else fragment)
            * repeats
            for fragment, repeats in spec
        )
        for spec in text_specs
    ]
    assert token_counts(transducer, pa.array(texts), *chunk_lengths).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_token_counts_are_exact_across_scans_and_transition_table_resets(
    transducer, library, monkeypatch
):
    monkeypatch.setattr("bankweave.llm.token_counts.CHUNKS_PER_SCAN", 5)
    monkeypatch.setattr("bankweave.llm.transducer._MOST_TRANSITIONS", 10)
    texts = [generate_text(1, 100), "", "a" * 333, generate_text(2, 50)]
    assert token_counts(transducer, pa.array(texts), 9, 9).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_prefix_scan_matches_sequential_composition():
    exit_states, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    states, totals = np.arange(4), np.zeros(4, int)
    for chunk_exit_states, chunk_counts, *actual in zip(
        exit_states, counts, *prefix_scan(exit_states, counts)
    ):
        states, totals = chunk_exit_states[states], totals + chunk_counts[states]
        assert np.array_equal(actual, [states, totals])


def test_edge_case_rows(odd_docs, path, library):
    assert_same_rows(
        count_tokens(odd_docs, path), reference_token_counts(library, EDGE_CASE_ROWS)
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, path, library):
    # The invalid UTF-8 byte (0xFF) is intentional.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert_same_rows(
        count_tokens(docs, path), reference_token_counts(library, [(1, "a�b")])
    )


def test_empty_input(no_docs, path):
    assert count_tokens(no_docs, path).collect() == []
