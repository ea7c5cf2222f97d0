"""Readers for unquoted delimited files that map fields to a declared layout by position."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    format_string,
    get,
    lit,
    raise_error,
    size,
    when,
)

from bankweave.functions.encoding import UTF_8
from bankweave.functions.lines import split_fields
from bankweave.functions.numbers import is_invalid_number
from bankweave.layout import Layout
from bankweave.operators.fields import computed_once, first_rejection_reason
from bankweave.sources.files import read_lines
from bankweave.sources.folders import FolderListing
from bankweave.sources.stored import CSV_READ_OPTIONS


class TypedLines(NamedTuple):
    """A folder's data lines, split into typed valid rows and rejected rows with a ``reason``."""

    accepted: DataFrame
    refused: DataFrame


def read_csv_glob(
    spark: SparkSession,
    glob: str,
    sep: str,
    by_position: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read all matching files with Spark's CSV reader as string columns named by the header.

    Mismatched headers fail the job unless ``by_position`` is set, which maps columns by position. ``multi_line``
    allows line breaks in quoted values, but each file is then read by a single task.
    """
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        glob, sep=sep, multiLine=multi_line, enforceSchema=by_position
    )


def parse_text_fields(lines: DataFrame, layout: Layout, sep: str) -> DataFrame:
    """Parse each non-header line from ``read_lines`` into ``file_name`` and the layout's fields as strings."""
    fields_df = lines.filter(col("line_number") > 1).select(
        "file_name", split_fields("line", sep).alias("fields")
    )
    return fields_df.select("file_name", *layout.by_position("fields"))


def has_standard_header(layout: Layout, sep: str) -> Column:
    return col("header") == sep.join(layout.headers)


def get_file_headers(files: FolderListing, lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` for every listed file. Empty or blank files have a null header."""
    headers_df = lines.filter(col("line_number") == 1).select("file_name", "header")
    all_files_df = headers_df.unionByName(files.file_names(), allowMissingColumns=True)
    return all_files_df.groupBy("file_name").agg(F.max("header").alias("header"))


def find_drifted_headers(
    files: FolderListing, lines: DataFrame, layout: Layout, sep: str
) -> DataFrame:
    """Return ``file_name``, ``header`` and ``reason`` for each file whose header does not match the layout."""
    actual = split_fields("header", sep)
    expected = lit(layout.headers)
    has_missing = size(array_except(expected, actual)) > 0
    has_extra = size(array_except(actual, expected)) > 0
    checks = {
        "no_header": col("header").isNull(),
        "renamed_columns": has_missing & has_extra,
        "missing_columns": has_missing,
        "extra_columns": size(actual) > len(layout),
        "moved_columns": lit(True),
    }
    drifted_df = get_file_headers(files, lines).filter(
        ~coalesce(has_standard_header(layout, sep), lit(False))
    )
    return drifted_df.withColumn("reason", first_rejection_reason(checks))


def read_typed_csv(
    spark: SparkSession,
    folder: str | FolderListing,
    layout: Layout,
    sep: str,
    encoding: str = UTF_8,
    pattern: str = "*",
    strict: bool = True,
) -> TypedLines:
    """Read delimited files with the layout's column names and types, skipping headers without validating them.

    A line is valid if it has the layout's field count, with an optional trailing separator, and no malformed numbers.
    In strict mode an invalid line fails the job when the accepted rows are evaluated.
    """
    lines = read_lines(spark, folder, encoding, pattern).filter(col("line_number") > 1)
    field_count = size("fields")
    has_valid_count = (field_count == len(layout)) | (
        field_count == len(layout) + 1
    ) & (get("fields", len(layout)) == "")
    checks = {"field_count": ~has_valid_count}
    checks |= {
        f"bad_number:{field.name}": is_invalid_number(field.name, field.notation)
        for field in layout.numbers
    }
    validated_df = (
        lines.withColumn("fields", split_fields("line", sep))
        .select(
            "file_name", "line_number", "line", "fields", *layout.by_position("fields")
        )
        .withColumn("reason", first_rejection_reason(checks))
        .transform(computed_once, ["reason"])
    )

    is_valid = col("reason").isNull()
    if strict:
        error_message = format_string(
            "%s, line %d: %s", "file_name", "line_number", "reason"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return TypedLines(
        validated_df.filter(is_valid).select(
            "file_name", "line_number", *layout.all_typed()
        ),
        validated_df.filter(col("reason").isNotNull()).select(
            "file_name", "line_number", "line", "reason"
        ),
    )
