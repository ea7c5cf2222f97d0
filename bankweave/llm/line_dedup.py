"""Removes blocks of lines that a document shares with an earlier document.

Candidate pairs are generated from rare lines. In each window of repeated lines, the least frequent line is selected,
and the first document containing it becomes a candidate. Because rarity is relative, there is no frequency cutoff that
could hide a large duplicate cluster, and each copy is compared only with the original, never with the other copies.
That document may contain the line but not the window, so the first document with the same window hash also becomes a
candidate. Each candidate pair is aligned with patience diff. Only line hashes are shuffled until the blocks are known.

A line window is the shortest run of lines that starts or ends at a given line and reaches the minimum block length.
The windows inside a block cover the entire block.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    every,
    expr,
    inline,
    length,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bankweave.llm.patience import (
    find_aligned_runs,
    patience_diff,
    index_line_positions,
)
from bankweave.llm.tasks import document_key, find_first_occurrences, row_as_struct
from bankweave.llm.texts import WHITESPACE
from bankweave.operators.joins import join_lookup
from bankweave.workspace import materialize

BLOCK_CHARACTERS = 100

_BLOCKS_DDL = "array<struct<first_line: int, line_count: int, earlier_doc_id: long>>"
_BLOCK_TYPE = pa.struct(
    {"first_line": pa.int32(), "line_count": pa.int32(), "earlier_doc_id": pa.int64()}
)
_BATCH_ROWS = 500


def deduplicate_lines(
    docs: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_lines`` and the removed ``blocks`` for each row of ``docs``.

    Lines are split on line feeds and trimmed before comparison. Blank lines are ignored, and are removed only as part of
    an enclosing block. Two documents overlap if they share a run of lines with at least ``block_characters`` characters,
    or if all their lines are equal, regardless of length. Everything a document shares with an overlapping candidate is
    removed, in blocks of any length, while short lines that coincidentally match other documents are kept. Each block is
    reported with its zero-based ``first_line``, its ``line_count`` and the ``earlier_doc_id``.

    Documents are ordered by id with nulls last, and ties are broken by text hash. Rows with the same id and text are
    treated as one document and get the same result. Null and empty texts are unchanged, and long texts are aligned in
    full. Other columns are ignored, and empty input produces empty output.
    """
    annotated_df = _with_duplicate_blocks(
        docs.select("doc_id", "text"), block_characters
    )
    removed_lines = expr(
        "aggregate(blocks, 0L, (lines, block) -> lines + block.line_count)"
    )
    return annotated_df.select(
        "row.doc_id",
        _deduplicated_text().alias("text"),
        removed_lines.alias("removed_lines"),
        "blocks",
    )


def drop_repeated_blocks(
    docs: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in ``deduplicate_lines``, dropping fully duplicated documents."""
    annotated_df = _with_duplicate_blocks(docs, block_characters).filter(
        "emptied IS NOT TRUE"
    )
    return annotated_df.select(
        col("row").withField("text", _deduplicated_text()).alias("row")
    ).select("row.*")


def _with_duplicate_blocks(docs: DataFrame, block_characters: int) -> DataFrame:
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    fingerprints = transform(
        lines,
        lambda line: struct(xxhash64(line).alias("hash"), length(line).alias("size")),
    )
    fingerprints_df = materialize(
        docs.select(
            document_key().alias("key"), fingerprints.alias("lines")
        ).dropDuplicates(["key"])
    )
    pairs_df = materialize(_generate_candidate_pairs(fingerprints_df, block_characters))

    later_df = fingerprints_df.join(pairs_df.select("key").distinct(), "key")
    earlier_df = fingerprints_df.toDF("earlier", "lines").join(
        pairs_df.select("earlier").distinct(), "earlier"
    )
    alignment_input_df = later_df.unionByName(
        join_lookup(pairs_df, earlier_df, ["earlier"]), allowMissingColumns=True
    )
    key_type = fingerprints_df.schema["key"].dataType.simpleString()
    removals_df = (
        alignment_input_df.repartition("key")
        .sortWithinPartitions("key", "earlier")
        .select("key", "earlier.doc_id", "lines.hash", "lines.size")
        .mapInArrow(
            partial(_align_documents, block_characters=block_characters),
            f"key {key_type}, blocks {_BLOCKS_DDL}, stays array<boolean>, emptied boolean",
        )
    )
    rows_df = docs.select(document_key().alias("key"), row_as_struct(docs))
    annotated_df = join_lookup(
        rows_df, removals_df, ["key"], "left", keys_as_in=fingerprints_df
    )
    return annotated_df.withColumn(
        "blocks", coalesce("blocks", array().cast(_BLOCKS_DDL))
    )


def _deduplicated_text() -> Column:
    lines = zip_with(
        split("row.text", "\n"), "stays", lambda line, keep: when(keep, line)
    )
    return when(col("stays").isNull(), col("row.text")).otherwise(
        array_join(lines, "\n")
    )


def _generate_candidate_pairs(
    fingerprints_df: DataFrame, block_characters: int
) -> DataFrame:
    """Return candidate pairs as ``key`` and ``earlier``.

    Each document is paired with the first document that contains each of its line windows, the first that contains each
    window's rarest line, and the first whose non-blank lines are identical to its own.
    """
    non_blank_df = fingerprints_df.select(
        "key", F.filter("lines", lambda line: line["size"] > 0).alias("lines")
    )
    lines_df = non_blank_df.select(
        "key", posexplode("lines").alias("position", "line")
    ).select("key", "position", "line.*")
    line_stats_df = lines_df.groupBy("hash").agg(
        count("*").alias("uses"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    shared_hashes_df = line_stats_df.filter("first < last").drop("last")
    repeated_lines_df = join_lookup(lines_df, shared_hashes_df, ["hash"])

    def summarize_window(frame: WindowSpec) -> Column:
        meets_min_length = F.sum("size").over(frame) >= block_characters
        is_contiguous = F.max("position").over(frame) - F.min("position").over(
            frame
        ) < count("*").over(frame)
        rarest_line = when(
            every(col("first") < col("key")).over(frame),
            F.min(struct("uses", "first")).over(frame),
        )
        window_hash = xxhash64(collect_list("hash").over(frame))
        return when(
            meets_min_length & is_contiguous,
            struct(window_hash.alias("hash"), rarest_line["first"].alias("earlier")),
        )

    doc_window = Window.partitionBy("key")
    offsets_df = repeated_lines_df.withColumn(
        "end", F.sum("size").over(doc_window.orderBy("position"))
    )
    window_summaries_df = offsets_df.withColumn(
        "start", col("end") - col("size")
    ).select(
        "key",
        summarize_window(
            doc_window.orderBy("start").rangeBetween(0, block_characters - 1)
        ).alias("starting"),
        summarize_window(
            doc_window.orderBy("end").rangeBetween(1 - block_characters, 0)
        ).alias("ending"),
    )
    line_windows_df = materialize(
        window_summaries_df.select(
            "key", inline(array_distinct(array_compact(array("starting", "ending"))))
        )
    )
    rarest_line_pairs_df = line_windows_df.filter("earlier IS NOT NULL").select(
        "key", "earlier"
    )
    doc_hashes_df = non_blank_df.filter(F.size("lines") > 0).select(
        "key", xxhash64("lines.hash").alias("hash")
    )
    return rarest_line_pairs_df.union(
        find_first_occurrences(
            line_windows_df.select("key", "hash").union(doc_hashes_df)
        )
    ).distinct()


def _find_line_windows(
    sizes: list[int], block_characters: int
) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each line window, given the line lengths."""
    offsets = list(accumulate(sizes, initial=0))
    forward_windows = {
        (idx, bisect_left(offsets, offset + block_characters))
        for idx, offset in enumerate(offsets)
    }
    backward_windows = {
        (bisect_right(offsets, offset - block_characters) - 1, idx)
        for idx, offset in enumerate(offsets)
    }
    return sorted(
        (start, end)
        for start, end in forward_windows | backward_windows
        if start >= 0 and end <= len(sizes)
    )


def _align_documents(
    batches: Iterable[pa.RecordBatch], block_characters: int
) -> Iterator[pa.RecordBatch]:
    """Align each document with its candidates, one at a time, and yield the blocks to remove.

    Rows must be grouped by key, with the document's own line fingerprints first, followed by those of its candidates.
    """
    slices = (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )
    rows = (
        row
        for batch_slice in slices
        for row in zip(*(values.to_pylist() for values in batch_slice.columns))
    )

    def iter_removals() -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            aligner = _DocumentAligner(*next(group)[2:], block_characters)
            for _, earlier_id, hashes, sizes in group:
                aligner.delete_shared(
                    [line for line, size in zip(hashes, sizes) if size], earlier_id
                )
            if aligner.blocks:
                yield key, sorted(aligner.blocks), aligner.stays, not any(
                    aligner.stays[line_number] for line_number in aligner.numbers
                )

    key_type = pa.struct(
        {"no_id": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
    )
    removal_type = pa.struct(
        {
            "key": key_type,
            "blocks": pa.list_(_BLOCK_TYPE),
            "stays": pa.list_(pa.bool_()),
            "emptied": pa.bool_(),
        }
    )
    removals = iter_removals()
    while chunk := list(islice(removals, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, removal_type))


class _DocumentAligner:
    """Tracks the lines to remove from one document.

    Positions index the non-blank lines, and ``numbers`` maps them to the original line numbers.
    """

    def __init__(self, hashes: list[int], sizes: list[int], block_characters: int):
        self.numbers = [line_number for line_number, size in enumerate(sizes) if size]
        self.stays, self.blocks = [True] * len(sizes), []
        self._lines, self._sizes = (
            [values[line_number] for line_number in self.numbers]
            for values in (hashes, sizes)
        )
        self._positions = index_line_positions(self._lines, 0, len(self._lines))
        self._block_characters = block_characters

    def delete_shared(self, earlier_lines: list[int], earlier_id: int | None) -> None:
        """Remove all lines shared with the earlier document, if the two documents overlap.

        Aligned runs are removed first. Moved or repeated lines missed by the diff are then aligned segment by segment,
        and any remaining shared lines are removed individually.
        """
        earlier_index = index_line_positions(earlier_lines, 0, len(earlier_lines))
        shared_positions = sorted(
            position
            for line in earlier_index
            for position in self._positions.get(line, ())
        )

        def align(positions: list[int]) -> Iterator[range]:
            lines = [self._lines[position] for position in positions]
            earlier_positions = sorted(
                position for line in set(lines) for position in earlier_index[line]
            )
            pairs = patience_diff(
                lines, [earlier_lines[position] for position in earlier_positions]
            )
            return find_aligned_runs(
                (positions[left], earlier_positions[right]) for left, right in pairs
            )

        runs = list(align(shared_positions))
        if not (
            earlier_lines == self._lines
            or any(map(self._is_block, runs))
            or self._shares_stretch(shared_positions, earlier_lines)
        ):
            return
        for run in runs:
            self._delete(run, earlier_id)
        for segment in self._passages(shared_positions, set(pairwise(earlier_lines))):
            if self._is_block(segment) and any(
                self.stays[self.numbers[position]] for position in segment
            ):
                for run in align(segment):
                    self._delete(run, earlier_id)
        for position in shared_positions:
            self._delete(range(position, position + 1), earlier_id)

    def _shares_stretch(
        self, shared_positions: list[int], earlier_lines: list[int]
    ) -> bool:
        """Return whether the two documents have a line window in common.

        The diff can miss a block of repeated lines by matching them to duplicates elsewhere in the document.
        """
        sizes = [
            (
                self._sizes[self._positions[line][0]]
                if line in self._positions
                else self._block_characters
            )
            for line in earlier_lines
        ]
        earlier_windows = {
            tuple(earlier_lines[start:end])
            for start, end in _find_line_windows(sizes, self._block_characters)
        }
        return any(
            tuple(self._lines[run.start + start : run.start + end]) in earlier_windows
            for run in find_aligned_runs(zip(shared_positions, shared_positions))
            for start, end in _find_line_windows(
                self._sizes[run.start : run.stop], self._block_characters
            )
        )

    def _passages(
        self, shared_positions: list[int], adjacent_pairs: set[tuple[int, int]]
    ) -> Iterator[list[int]]:
        """Split the shared lines into segments wherever two consecutive lines are not adjacent in both documents."""
        split_points = [
            idx
            for idx, (previous, current) in enumerate(pairwise(shared_positions), 1)
            if current > previous + 1
            or (self._lines[previous], self._lines[current]) not in adjacent_pairs
        ]
        return (
            shared_positions[start:end]
            for start, end in pairwise([0, *split_points, len(shared_positions)])
        )

    def _is_block(self, positions: Iterable[int]) -> bool:
        return (
            sum(self._sizes[position] for position in positions)
            >= self._block_characters
        )

    def _delete(self, run: range, earlier_id: int | None) -> None:
        for remaining_run in find_aligned_runs(
            (position, position)
            for position in run
            if self.stays[self.numbers[position]]
        ):
            start = self.numbers[remaining_run[0]]
            end = self.numbers[remaining_run[-1]] + 1
            self.stays[start:end] = [False] * (end - start)
            self.blocks.append((start, end - start, earlier_id))
