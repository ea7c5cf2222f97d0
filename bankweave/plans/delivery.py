"""The delivery table: complaints joined to their banks and those banks' employer ratings, all as string columns.

It is built through a raw and a trusted layer, either as a full refresh or incrementally by file. Two reports show
which complaints the joins drop and which they fan out.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, lit, struct, when

from bankweave import sql_terms as sql
from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    FILE_KEY_COLUMNS,
    REGISTRY_MARKER,
    clean_reported_name,
    is_published,
    year_quarter,
)
from bankweave.functions.lines import split_fields_lenient
from bankweave.functions.text import empty_to_null, remove_marker, trim_text
from bankweave.layout import Layout, build_string_schema
from bankweave.operators.fields import (
    drop_duplicate_rows,
    drop_null_keys,
    first_rejection_reason,
    nullify_empty_strings,
    rename_columns,
    union_sources,
    find_new_rows,
)
from bankweave.operators.joins import join_lookup, join_using
from bankweave.sinks.batches import BatchTable
from bankweave.sinks.files import write_layer, write_snapshot, write_tables
from bankweave.sources.archive import restore_folder
from bankweave.sources.files import AUTO_DETECT_ENCODING, read_lines, read_records
from bankweave.sources.folders import FolderListing, list_folder
from bankweave.sources.stored import layer_path
from bankweave.sources.tables import read_ratings, read_table
from bankweave.workspace import cached, new_scratch_path, store, run_concurrently

_COMPLAINT_COLUMNS = [
    "cnpj",
    *(name for name in COMPLAINTS_LAYOUT.names if name != "cnpj_if"),
]
DELIVERY_COLUMNS = [
    *_COMPLAINT_COLUMNS,
    "nome",
    "segmento",
    *(name for name in EMPLOYERS_LAYOUT.names if name != "nome"),
]

# Maps each raw layer folder to the layout and delimiter of its ``*.csv`` files.
RAW_FOLDERS = {
    "banks": (BANKS_LAYOUT, ";"),
    "employers": (EMPLOYERS_LAYOUT, "|"),
    "complaints": (COMPLAINTS_LAYOUT, ";"),
}

_HEADER_MISMATCH = "other_header"


def trusted_banks(banks: DataFrame) -> DataFrame:
    return nullify_empty_strings(banks.select(BANKS_LAYOUT.names)).withColumn(
        "nome", remove_marker("nome", REGISTRY_MARKER)
    )


def trusted_employers(employers: DataFrame) -> DataFrame:
    return nullify_empty_strings(employers.select(EMPLOYERS_LAYOUT.names))


def trusted_complaints(complaints: DataFrame) -> DataFrame:
    """Clean raw complaints and drop rows without a CNPJ (company number), since it is the join key."""
    renamed = rename_columns(
        nullify_empty_strings(complaints.select(COMPLAINTS_LAYOUT.names)),
        {"cnpj_if": "cnpj"},
    )
    return drop_null_keys(renamed, ["cnpj"])


def join_delivery(
    banks: DataFrame,
    employers: DataFrame,
    distinct_complaints: DataFrame,
    all_complaints: DataFrame,
) -> DataFrame:
    """Join the deduplicated trusted tables on exact string keys, trimming ``clientes_ccs`` only after the join.

    ``distinct_complaints`` is a deduplicated subset of ``all_complaints``. Every input column reaches the output, so
    distinct inputs give a distinct result, and the wide, fanned-out rows never need a shuffle.
    """
    rated_banks = join_using(
        drop_duplicate_rows(employers), drop_duplicate_rows(banks), ["nome"]
    )
    joined = join_lookup(
        distinct_complaints, rated_banks, ["cnpj"], keys_as_in=all_complaints
    ).select(DELIVERY_COLUMNS)
    return joined.withColumn("clientes_ccs", trim_text("clientes_ccs"))


def build_delivery(
    spark: SparkSession,
    folders: Mapping[str, str],
    root: str,
    multi_line: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Overwrite the trusted tables from one folder per ``RAW_FOLDERS`` entry, then rebuild and return the delivery table.

    Files may be UTF-8 or Windows-1252, and fields are mapped by position. With ``multi_line``, files must be correctly
    quoted UTF-8, and quoted values may contain line breaks. Large files are split across tasks in both modes.

    A header mismatch raises ``ValueError`` before any table is modified. With ``lenient``, the file is loaded anyway,
    unless it is an employer extract. Skipped files, including those without a header, are listed in ``reports``.
    """
    cleaners = {
        "banks": trusted_banks,
        "employers": trusted_employers,
        "complaints": trusted_complaints,
    }
    trusted, file_issues = {}, []
    for name, clean in cleaners.items():
        records, invalid_files = _read_raw_folder(
            list_folder(spark, folders[name]), *RAW_FOLDERS[name], multi_line
        )
        if lenient and name == "employers":
            records = records.filter("standard")
        elif lenient:
            invalid_files = invalid_files.filter(col("reason") != _HEADER_MISMATCH)
        trusted[layer_path(root, "trusted", name)] = clean(records)
        file_issues.append(invalid_files.select(lit(name).alias("folder"), "*"))

    first_error = F.min(
        when(col("reason") != "no_header", struct("folder", "file_name", "reason"))
    )
    report = store(union_sources(*file_issues), fault=first_error)
    if (error := report.measures["fault"]) and not lenient:
        raise ValueError(
            "{}/{}: the file or its header does not conform ({})".format(*error)
        )
    banks, employers, complaints, _ = write_tables(
        trusted | {layer_path(root, "reports", "raw_files"): report.table}
    )
    delivery = join_delivery(
        banks, employers, drop_duplicate_rows(complaints), complaints
    )
    return write_layer(delivery, root, "delivery", "bank_complaints")


def get_raw_folder_paths(raw_root: str) -> dict[str, str]:
    return {name: f"{raw_root}/{name}" for name in RAW_FOLDERS}


def _read_raw_folder(
    listing: FolderListing, layout: Layout, separator: str, multi_line: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the data rows with a ``standard`` header flag, and the ``file_name`` and ``reason`` of each invalid file."""
    spark = listing.spark
    record_dfs = []
    file_status_dfs = []
    for pattern, sep in {
        "*.csv": separator,
        **({"*.tsv": "\t"} if layout is BANKS_LAYOUT else {}),
    }.items():
        files = list_folder(spark, listing, pattern)
        if multi_line:
            lines = read_records(spark, files, sep).toDF(
                "file_name", "defect", "line_number", "header", "line"
            )
        else:
            lines = read_lines(spark, files, AUTO_DETECT_ENCODING).withColumn(
                "defect", lit(None).cast("string")
            )
        headers = [
            quote + f"{quote}{sep}{quote}".join(layout.headers) + quote
            for quote in ("", '"')
        ]
        trailing_sep_headers = [
            header + sep for header in headers if layout is not EMPLOYERS_LAYOUT
        ]
        lines = lines.withColumn(
            "standard", col("header").isin(headers + trailing_sep_headers)
        )

        parsed = lines.filter(col("line_number") > 1).select(
            "standard", split_fields_lenient("line", sep).alias("fields")
        )
        record_dfs.append(parsed.select("standard", *layout.by_position("fields")))
        first_lines = lines.filter(coalesce("line_number", lit(1)) == 1).select(
            "file_name", "defect", "standard"
        )
        file_status_dfs.append(
            first_lines.unionByName(files.file_names(), allowMissingColumns=True)
        )

    checks = {
        "no_header": F.max("standard").isNull(),
        _HEADER_MISMATCH: ~F.max("standard"),
    }
    reason = coalesce(F.max("defect"), first_rejection_reason(checks)).alias("reason")
    return (
        union_sources(*record_dfs),
        union_sources(*file_status_dfs).groupBy("file_name").agg(reason).dropna(),
    )


def export_raw_layer(
    banks: DataFrame, employers: DataFrame, complaints: DataFrame, root: str
) -> str:
    """Export the archived records to the raw layer as delimited files, and return the layer's path."""

    def export(df: DataFrame, name: str) -> None:
        layout, sep = RAW_FOLDERS[name]
        write_snapshot(
            df,
            layer_path(root, "raw", name),
            dict(zip(layout.names, layout.headers)),
            sep,
        )

    run_concurrently(
        banks.sparkSession,
        lambda: export(banks, "banks"),
        lambda: export(employers, "employers"),
        lambda: export(complaints, "complaints"),
    )
    return f"{root}/raw"


def delivery_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(
        spark, path, build_string_schema(DELIVERY_COLUMNS).add("first_run", "integer")
    )


def refresh_delivery(
    banks: DataFrame, employers: DataFrame, complaints: DataFrame, table: BatchTable
) -> None:
    """Append the unprocessed complaint files to the delivery table as a new batch.

    Each batch records its files and its distinct, untrimmed complaint rows. Resent rows are deduplicated against
    those, before the join fans them out and before trimming can make different rows identical.
    """
    batch_id = table.last_id() + 1
    unprocessed = table.not_yet_in("files", complaints, FILE_KEY_COLUMNS)
    cleaned = trusted_complaints(unprocessed)
    with cached(
        find_new_rows(cleaned, table.read_attached("lines", cleaned.schema))
    ) as new_rows:
        delivery = join_delivery(
            trusted_banks(banks), trusted_employers(employers), new_rows, cleaned
        )
        processed = {
            "files": unprocessed.select(FILE_KEY_COLUMNS).distinct(),
            "lines": new_rows,
        }
        table.append(
            delivery.withColumn("first_run", lit(batch_id + 1)), batch_id, processed
        )


def _read_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    banks = read_table(spark, data_dir, "banks")
    complaints = read_table(spark, data_dir, "complaints")
    return banks, read_ratings(spark, data_dir), complaints


def _count_employers_per_cnpj(banks: DataFrame, employers: DataFrame) -> DataFrame:
    """Count the bank rows (``bank_lines``) and bank-employer join rows (``bank_employer_pairs``) per raw CNPJ."""
    employer_counts = (
        trusted_employers(employers).groupBy("nome").agg(count("*").alias("employers"))
    )
    pair_count = col("count") * coalesce("employers", lit(0))
    return (
        trusted_banks(banks)
        .groupBy("cnpj", "nome")
        .count()
        .join(employer_counts, "nome", "left")
        .groupBy("cnpj")
        .agg(
            F.sum("count").alias("bank_lines"),
            F.sum(pair_count).alias("bank_employer_pairs"),
        )
    )


def layered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the joined, deduplicated delivery table from the three sources via the raw and trusted layers."""
    root = new_scratch_path(spark, "layers")
    return build_delivery(
        spark,
        get_raw_folder_paths(export_raw_layer(*_read_sources(spark, data_dir), root)),
        root,
        multi_line=True,
    )


def legacy_files_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery table directly from the original registry, employer and legacy-encoded complaint files."""
    folders = run_concurrently(
        spark,
        *(
            partial(restore_folder, spark, data_dir, name)
            for name in ("banks", "employers", "inbox")
        ),
    )
    return build_delivery(
        spark,
        dict(zip(RAW_FOLDERS, folders)),
        new_scratch_path(spark, "layers"),
        lenient=True,
    )


def delivery_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published complaint files into the delivery table, then append the resent files incrementally."""
    banks, employers, complaints = _read_sources(spark, data_dir)
    table = delivery_table(spark, new_scratch_path(spark, "delivery"))
    refresh_delivery(banks, employers, complaints.filter(is_published()), table)
    refresh_delivery(banks, employers, complaints, table)
    return table.read()


def delivery_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaint rows per quarter by outcome: delivered, or the reason they were dropped."""
    banks, employers, complaints = _read_sources(spark, data_dir)
    complaint_keys = complaints.select(
        coalesce(year_quarter(), lit("none")).alias("year_quarter"),
        clean_reported_name().alias("clean_name"),
        empty_to_null("cnpj_if").alias("cnpj"),
    )
    key_counts = (
        complaint_keys.groupBy(complaint_keys.columns)
        .count()
        .withColumn("number", BANKS_LAYOUT.typed("cnpj"))
    )
    registered_cnpjs = banks.select(
        BANKS_LAYOUT.typed("cnpj").alias("number"), lit(True).alias("registered")
    ).distinct()
    outcome = first_rejection_reason(
        {
            "delivered": col("bank_employer_pairs") > 0,
            "no_employer": col("bank_lines").isNotNull(),
            "no_number": col("number").isNull(),
            "number_format": col("registered"),
            "unknown_number": lit(True),
        }
    )
    join_inputs = (
        key_counts,
        _count_employers_per_cnpj(banks, employers),
        registered_cnpjs,
    )
    key_counts, raw_cnpj_lookup, typed_cnpj_lookup = run_concurrently(
        spark, *(partial(store, df) for df in join_inputs)
    )
    return (
        join_lookup(key_counts.table, raw_cnpj_lookup, ["cnpj"], "left")
        .transform(
            join_lookup,
            typed_cnpj_lookup,
            ["number"],
            "left",
            keys_as_in=key_counts.table,
        )
        .groupBy("year_quarter", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("line_count"),
            countDistinct("clean_name").alias("name_count"),
        )
    )


def join_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CNPJs whose complaints fan out in the delivery join, using key counts instead of running that join."""
    banks, employers, complaints = _read_sources(spark, data_dir)
    complaint_counts = (
        trusted_complaints(complaints)
        .groupBy("cnpj")
        .agg(count("*").alias("complaint_lines"))
    )
    return (
        _count_employers_per_cnpj(banks, employers)
        .filter(col("bank_employer_pairs") >= 2)
        .join(complaint_counts, "cnpj")
        .withColumn("joined_rows", col("bank_employer_pairs") * col("complaint_lines"))
    )


_TRUSTED_SQL = f"""
WITH b AS (SELECT {sql.nullif_empty(["segmento", "cnpj"])},
                  {sql.unmarked("nullif(nome, '')", REGISTRY_MARKER)} AS nome FROM banks),
     e AS (SELECT {sql.nullif_empty(EMPLOYERS_LAYOUT.names)} FROM {sql.ALL_RATINGS}),
     c AS (SELECT source_file, {sql.nullif_empty(COMPLAINTS_LAYOUT.names)} FROM complaints)"""

DELIVERY_BY_RUN_SQL = f"""{_TRUSTED_SQL}
SELECT * REPLACE (trim(clientes_ccs, ' ') AS clientes_ccs) FROM (
    SELECT {", ".join(DELIVERY_COLUMNS)}, min(CASE WHEN {sql.IS_PUBLISHED} THEN 1 ELSE 2 END) AS first_run
    FROM b JOIN e USING (nome) JOIN c ON cnpj = cnpj_if GROUP BY ALL)"""

DELIVERY_SQL = f"SELECT * EXCLUDE (first_run) FROM ({DELIVERY_BY_RUN_SQL})"

LOSS_FUNNEL_SQL = f"""{_TRUSTED_SQL}
SELECT coalesce({sql.YEAR_QUARTER}, 'none') AS year_quarter,
       CASE WHEN cnpj_if IN (SELECT cnpj FROM b JOIN e USING (nome)) THEN 'delivered'
            WHEN cnpj_if IN (SELECT cnpj FROM b) THEN 'no_employer'
            WHEN {sql.typed(COMPLAINTS_LAYOUT["cnpj_if"])} IS NULL THEN 'no_number'
            WHEN {sql.typed(COMPLAINTS_LAYOUT["cnpj_if"])} IN (SELECT {sql.typed(BANKS_LAYOUT["cnpj"])} FROM b) THEN 'number_format'
            ELSE 'unknown_number' END AS outcome,
       count(*) AS line_count, count(DISTINCT {sql.clean_reported_name()}) AS name_count
FROM c GROUP BY 1, 2"""

KEY_MULTIPLICITY_SQL = f"""{_TRUSTED_SQL}
SELECT *, bank_employer_pairs * complaint_lines AS joined_rows
FROM (SELECT cnpj, count(*) AS bank_lines FROM b GROUP BY 1)
JOIN (SELECT cnpj, count(*) AS bank_employer_pairs FROM b JOIN e USING (nome) GROUP BY 1) USING (cnpj)
JOIN (SELECT cnpj_if AS cnpj, count(*) AS complaint_lines FROM c GROUP BY 1) USING (cnpj)
WHERE bank_employer_pairs >= 2"""
