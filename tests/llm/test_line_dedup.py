from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from bankweave.llm.line_dedup import (
    BLOCK_CHARACTERS,
    deduplicate_lines,
    drop_repeated_blocks,
)
from bankweave.llm.patience import patience_diff
from bankweave.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

A, B, C, D, E, F = (generate_text(seed, 30) for seed in range(10, 16))


def reference_line_dedup(rows):
    """Yield each doc_id with the line numbers of its long blocks seen in earlier documents (all lines for an exact duplicate)."""
    seen_blocks, seen_texts = set(), set()
    for doc_id, text, *_ in sorted(rows):
        lines, blocks = text.split("\n"), {}
        for start in range(len(lines)):
            ends = (
                end
                for end in range(start, len(lines) + 1)
                if sum(map(len, lines[start:end])) >= BLOCK_CHARACTERS
            )
            if end := next(ends, None):
                blocks[range(start, end)] = tuple(lines[start:end])
        duplicate_lines = {
            line_no
            for line_range, block in blocks.items()
            if block in seen_blocks
            for line_no in line_range
        }
        if text.strip() and text in seen_texts:
            duplicate_lines = set(range(len(lines)))
        seen_texts.add(text)
        seen_blocks.update(blocks.values())
        yield doc_id, duplicate_lines


def test_query_removes_all_duplicate_blocks_and_only_lines_found_in_earlier_documents(
    spark, corpus_dir, corpus
):
    lines_by_doc_id = {row.doc_id: row.text.split("\n") for row in corpus}
    results = sorted(deduplicated_lines(spark, corpus_dir).collect())
    for result, (doc_id, duplicate_lines) in zip(
        results, reference_line_dedup(corpus), strict=True
    ):
        lines, removed_lines = lines_by_doc_id[doc_id], set()
        for start, count, earlier_doc_id in result.blocks:
            assert earlier_doc_id < doc_id and "\n".join(
                lines[start : start + count]
            ) in "\n".join(lines_by_doc_id[earlier_doc_id])
            removed_lines.update(range(start, start + count))
        assert (
            duplicate_lines <= removed_lines
            and bool(duplicate_lines) == bool(removed_lines)
            and result.removed_lines == len(removed_lines)
        )
        assert result.text == "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
    assert sum(bool(result.blocks) for result in results) > 50


@settings(deadline=None)
@given(st.lists(st.integers(0, 7)), st.lists(st.integers(0, 7)))
def test_patience_diff_returns_maximal_ordered_alignment(left, right):
    alignment = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in alignment)
    for before, after in pairwise([(-1, -1), *alignment, (len(left), len(right))]):
        assert before[0] < after[0] and before[1] < after[1]
        assert not set(left[before[0] + 1 : after[0]]) & set(
            right[before[1] + 1 : after[1]]
        )


def test_patience_diff_anchors_on_unique_lines():
    assert patience_diff("ab}}}", "}}}ab") == [(0, 3), (1, 4)]
    assert patience_diff("cabde", "abdce") == [(1, 0), (2, 1), (3, 2), (4, 4)]


def test_removes_duplicate_blocks_from_later_document(spark):
    cases = [
        (["Menu", A, "Short.", B, C], ["Menu", A, "Short.", B, C]),
        (["Menu", D, "Short."], ["Menu", D, "Short."]),
        (["Intro", f"  {A}\r", "", "Short.", B, "", "Own"], ["Intro", "", "Own"]),
        ([C, B, "Moved", A, "Twice", A], ["Moved", "Twice"]),
        ([A, D, E], [E]),
        ([E, F, F], [F, F]),
        (["Menu", A, "Short.", B, C], []),
    ]
    results = sorted(
        deduplicate_lines(
            documents(spark, ["\n".join(lines) for lines, _ in cases])
        ).collect()
    )
    assert [row.text for row in results] == ["\n".join(lines) for _, lines in cases]
    assert [list(map(tuple, results[i].blocks)) for i in (2, 4)] == [
        [(1, 4, 0)],
        [(0, 1, 0), (1, 1, 1)],
    ]


def test_keeps_frequent_block_of_short_lines_only_in_first_document(spark, low_limits):
    notice = generate_text(1, 60, line_words=5)
    results = sorted(
        deduplicate_lines(
            documents(spark, [f"top {n}\n{notice}\nend {n}" for n in range(150)])
        ).collect()
    )
    assert [row.text for row in results] == [
        f"top 0\n{notice}\nend 0",
        *(f"top {n}\nend {n}" for n in range(1, 150)),
    ]
    assert {block.earlier_doc_id for row in results for block in row.blocks} == {0}


def get_deduplicated_lines(spark, doc_lines):
    results = deduplicate_lines(
        documents(spark, ["\n".join(lines) for lines in doc_lines])
    ).collect()
    return [row.text.splitlines() for row in sorted(results)]


def test_removes_duplicate_block_whose_lines_first_appear_separately(spark):
    menu, footer, terms, rights = (line[:59] + "." for line in (B, C, D, E))
    earlier_docs = [
        [menu],
        [footer],
        [menu, footer],
        [terms, "Apart", terms, rights, "Again", rights],
        [A],
        ["Tail"],
    ]
    later_docs = [
        ["One", menu, footer],
        [menu, footer, "Two"],
        ["Three", terms, rights],
        [A, "Tail"],
        [A, "Tail", "Four"],
    ]
    assert get_deduplicated_lines(spark, earlier_docs + later_docs) == [
        *earlier_docs,
        ["One"],
        ["Two"],
        ["Three"],
        ["Tail"],
        ["Four"],
    ]


def test_removes_short_matches_only_between_overlapping_documents(spark):
    earlier_docs = [["Menu", "Old", A, "Older", "Bye", "Imprint"], ["Menu", B, "Bye"]]
    later_docs = [
        ["Menu", "New", A, "Newer", "Bye", "Imprint"],
        ["Bye", "Moved", A, "Too", "Menu"],
    ]
    assert get_deduplicated_lines(spark, earlier_docs + later_docs) == [
        *earlier_docs,
        ["New", "Newer"],
        ["Moved", "Too"],
    ]


def test_drops_duplicate_documents_regardless_of_length(spark):
    docs_df = documents(
        spark,
        [
            "Hi\nthere\nall",
            "Hi\nthere",
            " Hi\n\nthere\n",
            "there\nHi",
            "Hi",
            "Hi",
            " ",
            " ",
        ],
    )
    assert sorted(row.doc_id for row in drop_repeated_blocks(docs_df).collect()) == [
        0,
        1,
        3,
        4,
        6,
        7,
    ]


def test_very_long_near_duplicate(spark):
    lines = [f"line {n % 7 and n}" for n in range(40_000)]
    docs_df = documents(
        spark,
        [
            "\n".join(lines),
            "\n".join(["new", *lines[:20_000], "edit", *lines[20_001:], "end"]),
        ],
    )
    assert (
        deduplicate_lines(docs_df).filter("doc_id = 1").first().text == "new\nedit\nend"
    )


def test_edge_case_rows(odd_docs):
    expected = [(7, "", 3) if row[0] == 7 else (*row[:2], 0) for row in EDGE_CASE_ROWS]
    assert_same_rows(deduplicate_lines(odd_docs).drop("blocks"), expected)

    deduplicated_df = drop_repeated_blocks(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(deduplicated_df, [row for row in rows_of(odd_docs) if row[0] != 7])


def test_empty_input(no_docs):
    assert deduplicate_lines(no_docs).collect() == []
