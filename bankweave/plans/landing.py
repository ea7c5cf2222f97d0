"""Audits of the landing file archive, to run before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    count,
    greatest,
    length,
    lit,
    ltrim,
    min_by,
    nullif,
    octet_length,
    posexplode,
    regexp_substr,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from bankweave.domain import BANKS_LAYOUT, COMPLAINTS_LAYOUT, EMPLOYERS_LAYOUT
from bankweave.functions.encoding import (
    LATIN_1,
    UTF_8,
    WINDOWS_1252,
    decode_text,
    is_utf8,
    latin1_as_windows,
    strip_byte_order_mark,
)
from bankweave.functions.lines import split_fields, split_lines, normalize_line_endings
from bankweave.operators.joins import join_lookup
from bankweave.sinks.files import write_table
from bankweave.sources.tables import read_table
from bankweave.workspace import materialize, new_scratch_path


def convert_to_utf8(files: DataFrame) -> DataFrame:
    """Convert each file to UTF-8 with LF line endings and no BOM. Non-UTF-8 files are decoded as Windows-1252."""
    utf8_text = normalize_line_endings(
        ltrim(col("file_bytes").cast("string"), lit("\N{BYTE ORDER MARK}"))
    )
    legacy_lines = split(
        normalize_line_endings(decode_text("file_bytes", LATIN_1)), "\n"
    )
    legacy_text = array_join(transform(legacy_lines, latin1_as_windows), "\n")
    return (
        files.withColumn(
            "source_encoding",
            when(is_utf8("file_bytes"), UTF_8).otherwise(WINDOWS_1252),
        )
        .withColumn(
            "content",
            when(col("source_encoding") == UTF_8, utf8_text).otherwise(legacy_text),
        )
        .withColumn("utf8_bytes", octet_length("content").cast("bigint"))
        .select(
            "file_id", "folder", "file_name", "source_encoding", "content", "utf8_bytes"
        )
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """Return each file's size, line count and the earlier file it duplicates, if any. Shuffles digests, never content."""
    line_count = size(split_lines(decode_text("file_bytes", LATIN_1)))
    file_stats = materialize(
        files.select(
            "file_id",
            "folder",
            "file_name",
            "arrived_at",
            length("file_bytes").cast("bigint").alias("byte_count"),
            greatest(line_count - 1, lit(0)).cast("bigint").alias("data_lines"),
            sha2("file_bytes", 256).alias("digest"),
        )
    )
    originals = (
        file_stats.filter(col("byte_count") > 0)
        .groupBy("folder", "digest")
        .agg(
            min_by("file_id", struct("arrived_at", "file_id")).alias("original"),
            count("*").alias("files"),
        )
        .filter(col("files") > 1)
    )
    copy_of = nullif(col("original"), col("file_id")).alias("copy_of")
    joined = join_lookup(file_stats, originals, ["folder", "digest"], "left")
    return joined.select(
        "file_id", "folder", "file_name", "byte_count", "data_lines", copy_of
    )


def find_header_differences(files: DataFrame) -> DataFrame:
    """Return one row per position at which a file's header differs from the standard header for its folder."""

    def first_line(text: Column) -> Column:
        return regexp_substr(text, lit(r"[^\r\n]+"))

    utf8_header = first_line(strip_byte_order_mark("file_bytes").cast("string"))
    legacy_header = latin1_as_windows(first_line(decode_text("file_bytes", LATIN_1)))
    folder = col("folder")
    actual_names = (
        when(col("header").isNull(), array())
        .when(folder == "employers", split_fields("header", "|"))
        .when(col("file_name").endswith(".tsv"), split_fields("header", "\t"))
        .otherwise(split_fields("header", ";"))
    )
    expected_names = (
        when(folder == "banks", lit(BANKS_LAYOUT.headers))
        .when(folder == "employers", lit(EMPLOYERS_LAYOUT.headers))
        .otherwise(lit(COMPLAINTS_LAYOUT.headers))
    )
    name_pairs = arrays_zip(
        expected_names.alias("expected_name"), actual_names.alias("found_name")
    )
    return (
        files.withColumn(
            "header", when(is_utf8("file_bytes"), utf8_header).otherwise(legacy_header)
        )
        .select("file_id", posexplode(name_pairs).alias("position", "names"))
        .select("file_id", (col("position") + 1).alias("field_position"), "names.*")
        .filter(~col("expected_name").eqNullSafe(col("found_name")))
    )


def files_to_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a UTF-8 copy of every landing file, normalizing its encoding and line endings."""
    converted = convert_to_utf8(read_table(spark, data_dir, "landing_files"))
    return write_table(converted, new_scratch_path(spark, "utf8-files")).drop(
        "folder", "file_name"
    )


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest that counts the records in every landing file and flags duplicate files."""
    return write_table(
        build_manifest(read_table(spark, data_dir, "landing_files")),
        new_scratch_path(spark, "manifest"),
    )


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renamed, reordered, missing and extra columns before fields are mapped by position."""
    return find_header_differences(read_table(spark, data_dir, "landing_files"))
