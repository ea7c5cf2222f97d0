"""File sinks that are overwritten on each run: Parquet tables, CSV exports and JSON documents.

In overwrite mode, Spark deletes the output before computing the new rows. If the output already exists, the rows are first
materialized in the shared folder, so a job that fails on its input leaves the existing output intact.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    pmod,
    replace,
    transform,
    when,
    xxhash64,
)

from bankweave import storage
from bankweave.functions.columns import column
from bankweave.functions.json_records import to_json_record
from bankweave.sources.stored import layer_path
from bankweave.workspace import cached, materialize, run_concurrently

# By default, Spark trims values, writes empty strings as "" and escapes quotes with a backslash. Quoted CSV is not
# splittable on read, so cap the number of records per file.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "500000",
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    return write_tables({path: rows})[0]


def write_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Overwrite Parquet tables, keyed by path, and read them back. No existing table is replaced until all are computed."""
    spark = next(iter(tables.values())).sparkSession
    staged_dfs = run_concurrently(
        spark,
        *(
            partial(_materialize_if_overwriting, rows, *tables)
            for rows in tables.values()
        ),
    )
    run_concurrently(
        spark,
        *(
            partial(rows.write.mode("overwrite").parquet, path)
            for path, rows in zip(tables, staged_dfs)
        ),
    )
    return [
        spark.read.schema(rows.schema).parquet(path) for path, rows in tables.items()
    ]


def write_layer(rows: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Overwrite a table in a layer, such as ``trusted`` or ``delivery``, and read it back."""
    return write_table(rows, layer_path(root, layer, name))


def write_csv(rows: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite a UTF-8 CSV export with one header per file. Nulls and empty strings are both written as empty fields."""
    _materialize_if_overwriting(rows, path).write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS
    ).csv(path, sep=sep)


def write_snapshot(
    rows: DataFrame, path: str, headers: Mapping[str, str], sep: str = ";"
) -> None:
    """Overwrite a CSV export, mapping column names to fixed ``headers``. Empty input writes only the header."""
    write_csv(
        rows.select(*(column(name).alias(header) for name, header in headers.items())),
        path,
        sep,
    )


def append_named_fields(
    records: DataFrame, fields_col: str, path: str, keys: Sequence[str] = ()
) -> None:
    """Append records with varying schemas to a CSV output. ``fields_col`` is an array of ``field_name``/``field_value`` structs.

    Records with the same field names in the same order share a ``layout=<hash>`` partition, where every file starts with
    those names as its header. Nulls are written as empty fields and empty strings as ``""``. To avoid skew, each layout is
    hashed into as many buckets as there are shuffle partitions, by the identifying ``keys`` or else by all columns. Building
    the headers takes an extra pass over ``records``, which reads no field values when ``keys`` is given.
    """
    names = column(fields_col)["field_name"]
    values = column(fields_col)["field_value"]
    num_buckets = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*map(column, keys or records.columns)), lit(num_buckets))
    partition_cols = xxhash64(names).alias("layout"), bucket.alias("part")
    layouts_df = records.select(*partition_cols, names.alias("names")).distinct()
    headers_df = layouts_df.select(
        "layout",
        "part",
        lit(False).alias("is_data"),
        _format_csv_line(col("names")).alias("line"),
    )
    lines_df = headers_df.union(
        records.select(*partition_cols, lit(True), _format_csv_line(values))
    )
    sorted_df = lines_df.repartition("layout", "part").sortWithinPartitions(
        "layout", "part", "is_data"
    )
    sorted_df.drop("is_data").write.mode("append").partitionBy("layout", "part").text(
        path
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 JSON Lines export, keeping null fields."""
    _materialize_if_overwriting(rows, path).write.mode("overwrite").json(
        path, ignoreNullFields=False
    )


def write_json_blocks(
    rows: DataFrame,
    path: str,
    fields: Sequence[str] | None = None,
    root_key: str = "data",
    block_rows: int = 1_000,
) -> None:
    """Overwrite a directory with one JSON document ``{"data": [...]}`` per file, each with at most ``block_rows`` rows.

    Each task chunks its own partition into documents, so no row numbering or shuffle is needed.
    """
    if block_rows < 1:
        raise ValueError("a document must hold at least one row")
    document_prefix = f"{{{json.dumps(root_key, ensure_ascii=False)}:["

    def build_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in batch[0].to_numpy(zero_copy_only=False)
        )
        while chunk := ",".join(islice(records, block_rows)):
            yield pa.RecordBatch.from_pydict(
                {"value": [document_prefix + chunk + "]}"]}
            )

    json_df = rows.select(to_json_record(*(fields or rows.columns)).alias("record"))
    documents_df = _materialize_if_overwriting(
        json_df.mapInArrow(build_documents, "value string"), path
    )
    documents_df.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def write_to_sinks(
    rows: DataFrame, sinks: Iterable[Callable[[DataFrame], object]]
) -> None:
    """Write ``rows`` to every sink, caching them so they are computed only once."""
    with cached(rows):
        for sink in sinks:
            sink(rows)


def _format_csv_line(values: Column) -> Column:
    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(value)

    return array_join(transform(values, quote_if_needed), ",", "")


def _materialize_if_overwriting(rows: DataFrame, *paths: str) -> DataFrame:
    return (
        materialize(rows)
        if any(storage.exists(rows.sparkSession, path) for path in paths)
        else rows
    )
