import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from bankweave.llm.bloom import BloomFilter
from bankweave.llm.decontamination import (
    BROADCAST_THRESHOLD_BYTES,
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from bankweave.llm.queries import benchmark_overlaps, read_corpus_table
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def build_shingles(text, width):
    words = split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )
    width = width or min(len(words), 5)
    return set(zip(*(words[offset:] for offset in range(width)))), width


def brute_force_overlaps(docs, items):
    shingled_items = [
        (item_id, *build_shingles(text, None))
        for item_id, text in set(map(tuple, items))
    ]
    for doc_id, text, *_ in docs:
        doc_shingles = {
            width: build_shingles(text, width)[0]
            for width in {width for *_, width in shingled_items}
        }
        for item_id, item_shingles, width in shingled_items:
            if item_shingles and 5 * (
                n_shared := len(item_shingles & doc_shingles[width])
            ) >= 4 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles), n_shared, n_shared / len(
                    item_shingles
                )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = list(
        brute_force_overlaps(
            corpus, read_corpus_table(spark, corpus_dir, "benchmark").collect()
        )
    )
    assert expected
    assert_same_rows(benchmark_overlaps(spark, corpus_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3_000])
def test_detects_complete_truncated_and_split_items_of_varying_size(
    spark, broadcast_bytes
):
    items = [
        (size, generate_text(size, size))
        for size in (3, 5, 6, 9, 14, 21, 37, 54, 104, 600)
    ]
    texts = []
    for size, item in items:
        words = item.split()
        filler = generate_text(-size - 1_000, 3_000)
        min_words = 4 - -4 * (size - 4) // 5
        texts += [
            f'{filler} "{item.upper()}", {filler}',
            f"{filler} {' '.join(words[:min_words])}",
        ]
        texts += [
            " ".join(words[: min_words - 1]),
            " ".join([*words[size // 2 - 2 :], filler, *words[: size // 2 + 2]]),
        ]
    expected = list(brute_force_overlaps(enumerate(texts), items))
    assert {row[1] for row in expected} == {size for size, _ in items} and 0.8 in {
        row[4] for row in expected
    }
    overlaps_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(overlaps_df, expected)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_edge_case_rows_in_documents_and_benchmark(spark, odd_docs, broadcast_bytes):
    suffix = " ".join(EDGE_CASE_ROWS[-2][1].split()[-12:])
    items = [
        (1, None),
        (2, " ... "),
        (None, generate_text(1, 30)),
        (3, generate_text(2, 20)),
        (3, generate_text(2, 20)),
        (3, suffix),
    ]
    expected = list(brute_force_overlaps(EDGE_CASE_ROWS, items))
    assert [row[0] for row in expected] == [None, 6, 6, 7, 8]
    assert_same_rows(
        find_contamination(
            odd_docs, benchmark(spark, items), broadcast_bytes=broadcast_bytes
        ),
        expected,
    )

    clean_df = drop_contaminated(
        odd_docs, benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert clean_df.columns == odd_docs.columns
    assert_same_rows(
        clean_df,
        [
            row
            for row in rows_of(odd_docs)
            if not list(brute_force_overlaps([row], items))
        ],
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, benchmark(spark, [(1, "a b c d e")])).collect()
        == []
    )
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_shuffle_join_handles_null_benchmark_text_and_empty_corpus(spark, no_docs):
    assert (
        find_contamination(
            no_docs, benchmark(spark, [(1, None)]), broadcast_bytes=0
        ).collect()
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(5_000, numPartitions=2).select(xxhash64("id"))
    bloom = BloomFilter(hashes_df, 5_000)
    absent_hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    assert bloom.may_hold(hashes_df.toArrow()[0].to_numpy().view(np.uint64)).all()
    assert bloom.may_hold(absent_hashes).mean() < 0.001


def test_containment_rule_rejects_zero_threshold():
    with pytest.raises(ValueError):
        ContainmentRule(threshold=0)
