"""Read input files as numbered lines or records.

A single-block file is numbered within the task that reads it. A larger file is split across tasks and numbered from
per-block line counts. Both paths split lines with the same expressions, so file size never affects the resulting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    first,
    get,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    posexplode_outer,
    repeat,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from bankweave.functions.encoding import (
    LATIN_1,
    UTF_8,
    WINDOWS_1252,
    decode_text,
    is_utf8,
    latin1_as_windows,
    strip_byte_order_mark,
)
from bankweave.functions.lines import is_well_quoted, split_lines, split_records
from bankweave.operators.fields import first_rejection_reason
from bankweave.operators.joins import join_lookup
from bankweave.sources.folders import (
    LINE_FEED,
    FolderListing,
    list_folder,
    stream_blocks,
)
from bankweave.workspace import materialize

# Pass as the encoding to detect it per file: UTF-8 if the whole file is valid UTF-8, otherwise Windows-1252.
AUTO_DETECT_ENCODING = "detected"

_BLOCK_KEY = ["file_name", "start"]


def read_lines(
    spark: SparkSession,
    folder: str | FolderListing,
    encoding: str = LATIN_1,
    pattern: str = "*",
) -> DataFrame:
    """Read the non-empty lines, including headers, of the matching files directly in ``folder``.

    Columns: ``file_name``, ``line_number`` (1-based), ``header`` (the file's first line) and ``line``.
    """
    small_files, large_files = list_folder(spark, folder, pattern).by_size()
    decoded_df = (
        small_files.blocks()
        .withColumn("is_utf8", is_utf8("content"))
        .withColumn("parts", _decode_lines(encoding))
    )
    lines = _explode_numbered_parts(_add_single_block_metadata(decoded_df), "line")
    if large_files.sizes:
        blocks = large_files.blocks()
        if encoding == AUTO_DETECT_ENCODING:
            utf8_flags_df = blocks.groupBy("file_name").agg(
                every(is_utf8("content")).alias("is_utf8")
            )
            blocks = join_lookup(blocks, utf8_flags_df, ["file_name"])
        lines = lines.union(
            _explode_numbered_parts(
                _add_multi_block_metadata(
                    blocks.withColumn("parts", _decode_lines(encoding))
                ),
                "line",
            )
        )
    return lines.filter(col("line_number").isNotNull())


def stream_new_files(
    spark: SparkSession,
    folder: str,
    file_log_dir: str,
    encoding: str = LATIN_1,
    pattern: str = "*",
) -> DataFrame:
    """Stream ``file_name``, ``line_id`` and ``line`` for the non-empty lines of each new file in ``folder``.

    Line IDs are unique and stable across retries. ``file_log_dir`` stores the log of discovered files.
    """
    blocks = stream_blocks(spark, folder, file_log_dir, pattern)
    lines = blocks.select(
        "file_name",
        "position",
        posexplode(_decode_lines(encoding)).alias("place", "line"),
    )
    return lines.select(
        "file_name", (col("position") + col("place")).alias("line_id"), "line"
    )


def read_records(
    spark: SparkSession, folder: str | FolderListing, sep: str, pattern: str = "*"
) -> DataFrame:
    """Read the non-empty records of quoted UTF-8 CSV files, where a record may span multiple lines.

    Columns: ``file_name``, ``defect``, ``record_number`` (1-based), ``header`` (the first record) and ``record``.
    A file that cannot be split into records yields a single row with only ``file_name`` and ``defect`` set.
    """
    small_files, large_files = list_folder(spark, folder, pattern).by_size()
    defect = first_rejection_reason(
        {
            "invalid_utf8": ~is_utf8("content"),
            "stray_quote": ~is_well_quoted("text", sep),
        }
    )
    parsed_df = (
        small_files.blocks()
        .withColumn("text", _content_without_bom().cast("string"))
        .withColumn("defect", defect)
        .select(
            "file_name",
            "defect",
            when(col("defect").isNull(), split_records("text")).alias("parts"),
        )
        .withColumn("defect", coalesce("defect", when(size("parts") == 0, "no_header")))
    )
    records = _explode_numbered_parts(
        _add_single_block_metadata(parsed_df), "record", "defect"
    )
    if not large_files.sizes:
        return records
    return records.unionByName(
        _read_multi_block_records(
            large_files.blocks(LINE_FEED).filter(length("content") > 0), sep
        )
    )


def _content_without_bom() -> Column:
    return when(col("start") == 0, strip_byte_order_mark("content")).otherwise(
        col("content")
    )


def _decode_lines(encoding: str) -> Column:
    if encoding == AUTO_DETECT_ENCODING:
        return when(col("is_utf8"), _decode_lines(UTF_8)).otherwise(
            _decode_lines(WINDOWS_1252)
        )
    if encoding.lower() == WINDOWS_1252:
        # Convert per line, since few lines contain a byte that decodes differently from Latin-1.
        return transform(_decode_lines(LATIN_1), latin1_as_windows)
    return split_lines(
        decode_text(
            _content_without_bom() if encoding.lower() == UTF_8 else "content", encoding
        )
    )


def _add_single_block_metadata(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns(
        {"parts_before": lit(0).cast("bigint"), "header": get("parts", 0)}
    )


def _add_multi_block_metadata(blocks: DataFrame) -> DataFrame:
    """Add ``parts_before`` and ``header``, computed in a first pass that keeps one small summary row per block."""
    running_window = Window.partitionBy("file_name").orderBy("start")
    summaries = blocks.select(
        "file_name",
        "start",
        size("parts").alias("size"),
        get("parts", 0).alias("first"),
    )
    metadata_df = summaries.select(
        "file_name",
        "start",
        (F.sum("size").over(running_window) - col("size")).alias("parts_before"),
        first("first", ignorenulls=True).over(running_window).alias("header"),
    )
    return join_lookup(blocks, metadata_df, ["file_name", "start"])


def _explode_numbered_parts(
    blocks: DataFrame, part_column: str, *extra_columns: str
) -> DataFrame:
    """Explode ``parts`` into numbered rows. A block with no parts yields one row with a null part and number.

    Uses an outer explode because an inner one would add a filter that splits every block twice.
    """
    exploded_df = blocks.select(
        "*", posexplode_outer("parts").alias("place", part_column)
    )
    part_number = (col("parts_before") + col("place") + 1).alias(
        f"{part_column}_number"
    )
    return exploded_df.select(
        "file_name", *extra_columns, part_number, "header", part_column
    )


def _read_multi_block_records(blocks: DataFrame, sep: str) -> DataFrame:
    """Read the records of multi-block files.

    Only a block's first and last parts can belong to a record that spans blocks, so only those are shuffled.
    """
    summaries = materialize(
        _split_into_records(blocks, _compute_quote_parity(blocks)).select(
            *_BLOCK_KEY,
            "open_before",
            "open_after",
            is_utf8("content").alias("is_utf8"),
            is_well_quoted("text", sep).alias("well_quoted"),
            size("parts").alias("size"),
            get("parts", 0).alias("first"),
            try_element_at("parts", lit(-1)).alias("last"),
        )
    )
    file_window = Window.partitionBy("file_name")
    part_count = col("size")
    checks = {
        "invalid_utf8": ~every("is_utf8").over(file_window),
        "stray_quote": ~every("well_quoted").over(file_window)
        | (max_by("open_after", "start").over(file_window) == 1),
        "no_header": F.sum(part_count).over(file_window) == 0,
    }
    records_started = F.sum(part_count - col("open_before")).over(
        file_window.orderBy("start")
    )
    metadata_columns = {
        "defect": first_rejection_reason(checks),
        "parts_before": records_started - part_count,
    }
    validated_df = materialize(
        summaries.drop("first", "last").withColumns(metadata_columns)
    )
    valid_df = validated_df.filter(col("defect").isNull())

    boundary_df = materialize(
        _merge_boundary_records(
            summaries.select(*_BLOCK_KEY, "first", "last").join(valid_df, _BLOCK_KEY)
        )
    )
    headers = boundary_df.filter(col("record_number") == 1).select(
        "file_name", col("record").alias("header")
    )
    interior_columns = {
        "parts": F.slice("parts", 2, part_count - 2),
        "parts_before": col("parts_before") + 1,
    }
    interior_df = _split_into_records(
        blocks, valid_df.filter(part_count > 2).join(headers, "file_name")
    ).withColumns(interior_columns)
    return (
        _explode_numbered_parts(interior_df, "record")
        .unionByName(boundary_df.join(headers, "file_name"))
        .unionByName(
            validated_df.select("file_name", "defect").dropna().distinct(),
            allowMissingColumns=True,
        )
    )


def _compute_quote_parity(blocks: DataFrame) -> DataFrame:
    """Return the number of unclosed quotes (0 or 1) at the start and end of each block."""
    text = col("content").cast("string")
    quote_counts_df = blocks.withColumn(
        "quotes", octet_length(text) - octet_length(replace(text, lit('"')))
    )
    running_total = F.sum("quotes").over(
        Window.partitionBy("file_name").orderBy("start")
    )
    boundary_counts = {
        "open_before": running_total - col("quotes"),
        "open_after": running_total,
    }
    return quote_counts_df.select(
        *_BLOCK_KEY,
        *(
            (quotes % 2).cast("int").alias(name)
            for name, quotes in boundary_counts.items()
        ),
    )


def _split_into_records(blocks: DataFrame, quote_parity_df: DataFrame) -> DataFrame:
    """Add ``text`` and split it into ``parts``. A field that crosses a block boundary is balanced with a padding quote."""
    prefix, suffix = (
        repeat(lit('"'), col(name)) for name in ("open_before", "open_after")
    )
    text = concat(prefix, decode_text(_content_without_bom(), UTF_8), suffix)
    return (
        join_lookup(blocks, quote_parity_df, _BLOCK_KEY)
        .withColumn("text", text)
        .withColumn("parts", split_records("text"))
    )


def _merge_boundary_records(summaries: DataFrame) -> DataFrame:
    """Reassemble numbered records from each block's ``first`` and ``last`` parts, removing the padding quotes."""
    index = col("place")
    last_index = col("size") - 1
    boundary_df = summaries.filter(last_index >= 0).withColumn(
        "place", explode(array_distinct(array(lit(0), last_index)))
    )
    part = when(index == 0, col("first")).otherwise(col("last"))
    prefix_length = when(index == 0, col("open_before")).otherwise(0)
    suffix_length = when(index == last_index, col("open_after")).otherwise(0)
    fragment = substr(
        part, prefix_length + 1, length(part) - prefix_length - suffix_length
    ).alias("piece")
    record = array_join(
        sort_array(collect_list(struct("start", fragment)))["piece"], ""
    )
    return boundary_df.groupBy(
        "file_name", (col("parts_before") + index + 1).alias("record_number")
    ).agg(record.alias("record"))
