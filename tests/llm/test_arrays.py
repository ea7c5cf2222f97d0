"""The helpers that tasks use on hashes and batches of texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bankweave.llm.arrays import HashIndex, distinct, argsort_hashes, mix64
from bankweave.llm.hash_arrays import ShardedHashTable, HashTableReader
from bankweave.llm.tasks import rebatch_by_text_bytes
from bankweave.llm.texts import WORD_BYTES, TextBatch
from tests.llm.corpus import split_words

hashes = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(
    lambda values: np.array(values, np.uint64)
)
no_deadline = settings(deadline=None)


@no_deadline
@given(hashes)
def test_hashes_are_ordered_and_numbered_even_where_only_low_bits_differ(values):
    assert argsort_hashes(values).tolist() == np.argsort(values, kind="stable").tolist()
    _, *expected = np.unique(values, return_index=True, return_inverse=True)
    assert [part.tolist() for part in distinct(values)] == [
        part.tolist() for part in expected
    ]


@no_deadline
@given(hashes, hashes)
def test_the_index_finds_exactly_its_hashes(held, others):
    held = np.unique(held)
    positions = {value: at for at, value in enumerate(held)}
    sought = np.concatenate([others, held])
    assert HashIndex(held).find(sought).tolist() == [
        positions.get(value, len(held)) for value in sought
    ]


@no_deadline
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "\0", " ", "\n", "😀", "abcdefgh" * 2])
        ).map("".join)
    )
)
def test_words_have_equal_hashes_only_if_equal_and_keep_their_code_point_positions(
    texts,
):
    batch = TextBatch(pa.array(texts, pa.string()))
    spans = batch.runs(WORD_BYTES)
    words = [(text, word) for text in texts for word in split_words(text)]
    edges = zip(batch.code_points(spans.starts), batch.code_points(spans.ends))
    assert [
        text[start:end] for (text, _), (start, end) in zip(words, edges, strict=True)
    ] == [word for _, word in words]
    pairs = set(zip((word for _, word in words), batch.hashes(spans).tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_regrouping_does_not_depend_on_how_rows_arrive():
    table = pa.table({"text": ["x" * size for size in (0, 7, 30, 1, 1, 9, 0, 4)]})
    groupings = [
        [len(batch) for batch in rebatch_by_text_bytes(table.to_batches(rows), 10)]
        for rows in (1, 3, 8)
    ]
    assert groupings == [[3, 3, 2]] * 3


def test_stored_arrays_give_back_their_rows_from_mapped_files(tmp_path):
    table = ShardedHashTable(tmp_path.as_uri(), shard_bits=2, width=2)
    every = mix64(np.arange(1, 20_001, dtype=np.uint64))
    held = np.sort(every[::2][table.shards_of(every[::2]) != 1])
    for shard in range(4):
        own = held[table.shards_of(held) == shard]
        for _attempt in range(2):
            table.write_shard(shard, own, np.stack([own % 7 + 1, own >> 20]))

    reader = HashTableReader()
    allocated = pa.total_allocated_bytes()
    expected = np.stack([every % 7 + 1, every >> 20]) * np.isin(every, held)
    assert reader.lookup(table, every).tolist() == expected.tolist()
    assert pa.total_allocated_bytes() <= allocated
    assert len(list(tmp_path.iterdir())) == 4
