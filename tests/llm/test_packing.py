import zlib
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bankweave.llm.byte_bpe import ByteBpe, read_byte_bpe
from bankweave.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from bankweave.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *"a1 \n\t\r'.!<é😀\x00\x1c\x85\xa0    　。",
    "s",
    "ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder(path):
    return ByteBpe(read_byte_bpe(path))


def validate_and_sort_pieces(pieces, max_tokens=1024):
    """Return the pieces in sequence order, asserting that each sequence is contiguous and within `max_tokens`."""
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_length = 0
        for piece in sequence:
            assert piece.offset == sequence_length and piece.length > 0
            sequence_length += piece.length
        assert sequence_length <= max_tokens
    return pieces


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(ids_of, texts)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 25), st.sampled_from([0, 2])), min_size=1),
    st.integers(1, 12),
    st.integers(2, 30),
)
def test_optimal_cuts_match_exhaustive_search_cost(gaps, window, forced_cut_penalty):
    penalties = dict(
        zip(
            np.cumsum([gap for gap, _ in gaps]).tolist(),
            (penalty for _, penalty in gaps),
        )
    )

    def cost(start, end):
        return window - (end - start) + penalties.get(end, forced_cut_penalty)

    min_costs = [0]
    for end in range(1, max(penalties) + 1):
        min_costs.append(
            min(
                min_costs[start] + cost(start, end)
                for start in range(max(0, end - window), end)
            )
        )
    cuts = find_optimal_cuts(penalties.items(), window, forced_cut_penalty)
    assert (cuts[0], cuts[-1]) == (0, max(penalties)) and all(
        0 < end - start <= window for start, end in pairwise(cuts)
    )
    assert sum(cost(*span) for span in pairwise(cuts)) == min_costs[-1]


def test_query_packs_every_token_once_in_order_with_little_padding(
    spark, corpus_dir, corpus, ids_of
):
    pieces = validate_and_sort_pieces(packed_pieces(spark, corpus_dir))
    by_document = groupby(pieces, lambda piece: piece.doc_id)
    for row, (doc_id, doc_pieces) in zip(sorted(corpus), by_document, strict=True):
        ids = np.array([*ids_of(row.text), 0], "<u4")
        n_packed = 0
        for piece in doc_pieces:
            assert (doc_id, piece.start, piece.doc_tokens) == (
                row.doc_id,
                n_packed,
                len(ids),
            )
            n_packed += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : n_packed])
        assert n_packed == len(ids)
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark, path):
    docs_df = documents(
        spark,
        [
            "One two three. Four five six. Seven eight nine.",
            "Red green blue.",
            "Up and down.",
        ],
    )
    pieces = validate_and_sort_pieces(
        pack_documents(docs_df, path, PackingConfig(sequence_tokens=11)), 11
    )
    assert [(piece.doc_id, piece.length, piece.sequence_id) for piece in pieces] == [
        (0, 8, 0),
        (0, 5, 1),
        (1, 5, 1),
        (2, 5, 2),
    ]


def test_sharded_packing_preserves_order_regardless_of_partitioning(spark, path):
    docs_df = documents(
        spark, [(7 * n % 200 << 40, generate_text(n % 3 and n, 60)) for n in range(200)]
    )
    pieces = validate_and_sort_pieces(pack_documents(docs_df, path, shard_bytes=16_000))
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2
    assert [piece[:2] for piece in pieces] == sorted(piece[:2] for piece in pieces)
    assert (
        validate_and_sort_pieces(
            pack_documents(docs_df.repartition(5), path, shard_bytes=16_000)
        )
        == pieces
    )


def test_edge_case_rows_round_trip(odd_docs, path, ids_of):
    restored = []
    for piece in validate_and_sort_pieces(pack_documents(odd_docs, path)):
        restored += [(piece.doc_id, [])] * (piece.start == 0)
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert sorted(restored, key=repr) == sorted(
        ((row[0], [*ids_of(row[1]), 0]) for row in EDGE_CASE_ROWS), key=repr
    )


@pytest.mark.parametrize("texts, padding", [(["a b", ""], 0), (["a b", "c"], 3)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, path, ids_of, texts, padding
):
    pieces_df = pack_documents(
        documents(spark, texts), path, PackingConfig(sequence_tokens=8)
    )
    (sequence,) = assemble_sequences(pieces_df, 8, padding_id=300).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*ids_of(texts[0]), 0, *ids_of(texts[1]), 0] + [300] * padding
    )


def test_empty_input(no_docs, path):
    assert pack_documents(no_docs, path).collect() == []


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(tokenizer_path("word_bpe_49k.json"))
