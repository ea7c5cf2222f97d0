"""Readers for the data written by the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructField, StructType

# These options let values containing separators, quotes, any line break or NUL round-trip unchanged.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root}/{layer}/{name}"


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read a Parquet table from a layer such as ``trusted`` or ``delivery``."""
    return spark.read.parquet(layer_path(root, layer, name))


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    pattern: str = "*.csv",
    multi_line: bool = True,
) -> DataFrame:
    """Read a folder of quoted CSV files. Each header must match the schema's columns; empty fields become null.

    Files can be split across tasks only if ``multi_line`` is disabled, in which case values cannot contain line breaks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, pathGlobFilter=pattern)
    return reader.csv(
        path,
        schema=schema,
        sep=sep,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_json_blocks(
    spark: SparkSession, path: str, schema: StructType, array_field: str = "data"
) -> DataFrame:
    """Read a folder of ``{"data": [...]}`` documents, returning one row per array element."""
    document_schema = StructType([StructField(array_field, ArrayType(schema))])
    return spark.read.json(path, schema=document_schema, mode="FAILFAST").select(
        inline(array_field)
    )
