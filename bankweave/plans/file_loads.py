"""Load folders of source files into trusted tables. Invalid files and records go to the ``quarantine`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, lit

from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    REGISTRY_MARKER,
)
from bankweave.functions.encoding import UTF_8, WINDOWS_1252
from bankweave.functions.text import remove_marker
from bankweave.operators.fields import union_sources
from bankweave.sinks.files import write_tables
from bankweave.sources.archive import restore_folder, with_file_id
from bankweave.sources.delimited import (
    find_drifted_headers,
    has_standard_header,
    read_typed_csv,
    parse_text_fields,
)
from bankweave.sources.files import read_lines
from bankweave.sources.folders import list_folder
from bankweave.sources.quoted import COLUMN_TYPES, read_quoted_csv
from bankweave.sources.stored import layer_path
from bankweave.workspace import new_scratch_path

REGISTRY_SEPARATORS = {"*.csv": ";", "*.tsv": "\t"}


def load_banks(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Overwrite ``trusted/banks`` from CSV and TSV registry files. Files with header drift are reported but still loaded."""
    listing = list_folder(spark, folder)
    bank_dfs = []
    header_drift_dfs = []
    for pattern, sep in REGISTRY_SEPARATORS.items():
        files = list_folder(spark, listing, pattern)
        lines = read_lines(spark, files, UTF_8)
        bank_dfs.append(parse_text_fields(lines, BANKS_LAYOUT, sep))
        header_drift_dfs.append(find_drifted_headers(files, lines, BANKS_LAYOUT, sep))
    banks = union_sources(*bank_dfs).withColumn(
        "nome", remove_marker("nome", REGISTRY_MARKER)
    )
    return _write_load_outputs(
        banks, union_sources(*header_drift_dfs), root, "banks", findings_layer="reports"
    )


def load_employers(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Overwrite ``trusted/employers`` from the extracts whose header exactly matches the standard header."""
    files = list_folder(spark, folder, "*.csv")
    lines = read_lines(spark, files, UTF_8)
    employers = parse_text_fields(
        lines.filter(has_standard_header(EMPLOYERS_LAYOUT, "|")), EMPLOYERS_LAYOUT, "|"
    )
    return _write_load_outputs(
        employers,
        find_drifted_headers(files, lines, EMPLOYERS_LAYOUT, "|"),
        root,
        "employers",
    )


def load_legacy_complaints(
    spark: SparkSession, folder: str, root: str, strict: bool = False
) -> DataFrame:
    """Overwrite the typed ``trusted/legacy_complaints`` table from Windows-1252 files.

    In strict mode, a malformed line raises ``ValueError`` and the existing tables are left unchanged.
    """
    valid, rejected = read_typed_csv(
        spark, folder, COMPLAINTS_LAYOUT, ";", WINDOWS_1252, strict=False
    )
    if strict and (bad_row := rejected.first()):
        raise ValueError(
            f"{bad_row.file_name}, line {bad_row.line_number}: {bad_row.reason}"
        )
    return _write_load_outputs(
        valid.drop("line_number"), rejected, root, "legacy_complaints"
    )


def load_quoted_complaints(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Overwrite ``trusted/quoted_complaints`` from the files in which every record has exactly 14 fields."""
    parsed = read_quoted_csv(spark, folder, width=len(COMPLAINTS_LAYOUT))
    complaints = parsed.records.select(
        "file_name", *COMPLAINTS_LAYOUT.by_position("fields")
    )
    return _write_load_outputs(complaints, parsed.refused, root, "quoted_complaints")


def infer_folder_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Count the well-formed ``*.csv`` files per column and inferred type, and report each column's widest type."""
    types = lit(COLUMN_TYPES)
    return (
        read_quoted_csv(spark, folder, pattern="*.csv")
        .accepted.select(inline("columns"))
        .groupBy("name", "width")
        .agg(count("*").alias("files"), F.sum("filled").alias("filled_values"))
        .select(
            col("name").alias("column_name"),
            get(types, "width").alias("file_type"),
            "files",
            "filled_values",
            get(types, F.max("width").over(Window.partitionBy("name"))).alias(
                "merged_type"
            ),
        )
    )


def _write_load_outputs(
    df: DataFrame,
    findings: DataFrame,
    root: str,
    table_name: str,
    findings_layer: str = "quarantine",
) -> DataFrame:
    return write_tables(
        {
            layer_path(root, "trusted", table_name): df,
            layer_path(root, findings_layer, table_name): findings,
        }
    )[0]


def trusted_banks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV and TSV registry files, remove the group marker and overwrite the trusted bank table."""
    return with_file_id(
        load_banks(
            spark,
            restore_folder(spark, data_dir, "banks"),
            new_scratch_path(spark, "layers"),
        )
    )


def trusted_employers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-delimited employer extracts, quarantining files with schema drift."""
    folder = restore_folder(spark, data_dir, "employers")
    return with_file_id(
        load_employers(spark, folder, new_scratch_path(spark, "layers"))
    )


def legacy_complaint_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Windows-1252 complaint files into a typed table, quarantining malformed lines."""
    folder = restore_folder(spark, data_dir, "inbox")
    return with_file_id(
        load_legacy_complaints(spark, folder, new_scratch_path(spark, "layers"))
    )


def quoted_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load quoted complaint files whose fields contain delimiters, quotes and line breaks."""
    folder = restore_folder(spark, data_dir, "quoted")
    return with_file_id(
        load_quoted_complaints(spark, folder, new_scratch_path(spark, "layers"))
    )


def folder_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each file in the ``records`` folder to detect type drift."""
    return infer_folder_schema(spark, restore_folder(spark, data_dir, "records"))
