"""The wide report: each bank with its reconciled employer ratings and seven quarters of complaints pivoted into columns.

Unlike the delivery table, it is typed and joins on name, so it includes conglomerates, which have no CNPJ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count_if, struct, when

from bankweave import sql_terms as sql
from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    MEASURE_COLUMNS,
    PUBLISHED_FILES,
    REGISTRY_MARKER,
    REPORTED_MARKER,
    is_published,
)
from bankweave.functions.encoding import WINDOWS_1252
from bankweave.functions.text import strip_marker
from bankweave.operators.fields import (
    nullify_empty_strings,
    drop_null_or_empty,
    select_columns,
    union_sources,
)
from bankweave.operators.joins import join_lookup, join_on
from bankweave.operators.widen import pivot_periods
from bankweave.plans.ratings import (
    EMPLOYER_KEY,
    RECONCILED_SQL,
    read_extracts,
    reconcile_ratings,
    typed_ratings,
)
from bankweave.sinks.files import write_json_blocks, write_table
from bankweave.sources.delimited import read_typed_csv
from bankweave.sources.folders import list_folder
from bankweave.sources.stored import read_json_blocks
from bankweave.sources.tables import read_table
from bankweave.workspace import new_scratch_path, store, run_concurrently

_QUARTER_PREFIXES = {
    file_name: f"q{quarter}" for file_name, quarter in PUBLISHED_FILES.items()
}
_FIRST_QUARTER_COLUMNS = ["categoria", "tipo", "cnpj_if", "indice"]

RATED_BANK_COLUMNS = [
    "segmento",
    "cnpj",
    "nome_novo",
    *EMPLOYERS_LAYOUT.names,
    "flagfield",
]
QUARTER_COLUMNS = [
    *_FIRST_QUARTER_COLUMNS,
    *(
        f"{prefix}_{measure}"
        for prefix in _QUARTER_PREFIXES.values()
        for measure in MEASURE_COLUMNS
    ),
    "instituicao_financeira",
]
REPORT_COLUMNS = [
    *(name for name in RATED_BANK_COLUMNS if name not in ["nome_novo", *EMPLOYER_KEY]),
    *QUARTER_COLUMNS,
]


class WideReportInputs(NamedTuple):
    """Typed inputs of the wide report. The extracts also include ``line_id``, and the complaints ``source_file``."""

    banks: DataFrame
    base: DataFrame
    compare: DataFrame
    complaints: DataFrame


def read_inputs_from_files(
    spark: SparkSession,
    banks_path: str,
    base_path: str,
    compare_path: str,
    complaints_dir: str,
    layouts: Mapping[str, Layout],
) -> WideReportInputs:
    """Read the tab-separated registry, two pipe-separated extracts and a folder of published complaint files.

    ``layouts`` overrides the standard complaint layout by file name. A record that does not match its layout
    fails the job.
    """

    def read_extract(path: str) -> DataFrame:
        accepted_df = read_typed_csv(spark, path, EMPLOYERS_LAYOUT, "|").accepted
        return accepted_df.select(
            struct("file_name", "line_number").alias("line_id"), *EMPLOYERS_LAYOUT.names
        )

    def read_quarter(file_name: str) -> DataFrame:
        return read_typed_csv(
            spark,
            listing,
            layouts.get(file_name, COMPLAINTS_LAYOUT),
            ";",
            WINDOWS_1252,
            file_name,
        ).accepted

    listing = list_folder(spark, complaints_dir)
    quarters_df = union_sources(*map(read_quarter, PUBLISHED_FILES))
    registry_df = read_typed_csv(spark, banks_path, BANKS_LAYOUT, "\t").accepted
    return WideReportInputs(
        registry_df,
        read_extract(base_path),
        read_extract(compare_path),
        quarters_df.withColumnRenamed("file_name", "source_file"),
    )


def read_inputs_from_tables(spark: SparkSession, data_dir: str) -> WideReportInputs:
    base_df, compare_df = (
        typed_ratings(nullify_empty_strings(extract_df))
        for extract_df in read_extracts(spark, data_dir)
    )
    banks_df = nullify_empty_strings(
        read_table(spark, data_dir, "banks").select(BANKS_LAYOUT.all_typed())
    )
    complaints_df = read_table(spark, data_dir, "complaints").select(
        "source_file", *COMPLAINTS_LAYOUT.all_typed()
    )
    return WideReportInputs(banks_df, base_df, compare_df, complaints_df)


def rated_banks(inputs: WideReportInputs) -> DataFrame:
    """Join the registry to the reconciled employer ratings on name, regardless of the diff flag."""
    registry_df = inputs.banks.select(
        "segmento", "cnpj", strip_marker("nome", REGISTRY_MARKER).alias("nome_novo")
    )
    joined_df = join_on(
        reconcile_ratings(inputs.base, inputs.compare),
        registry_df,
        ["nome"],
        ["nome_novo"],
    )
    return select_columns(joined_df, RATED_BANK_COLUMNS)


def pivot_quarters(
    complaints_df: DataFrame,
    duplicates: Literal["multiply", "error"] = "multiply",
    also: Sequence[str] = (),
) -> DataFrame:
    """Pivot the quarterly measures into columns for institutions present in every published file.

    The join key is the raw name; the marker is stripped after the join. ``also`` lists extra columns from the first file.
    """
    named_df = drop_null_or_empty(complaints_df, "instituicao")
    passthrough_cols = [*_FIRST_QUARTER_COLUMNS, *also]
    pivoted_df = pivot_periods(
        named_df,
        "instituicao",
        "source_file",
        _QUARTER_PREFIXES,
        MEASURE_COLUMNS,
        passthrough_cols,
        duplicates,
    )
    name = strip_marker("instituicao", REPORTED_MARKER)
    cnpj = col("cnpj_if").cast("double")
    cleaned_df = pivoted_df.withColumns(
        {"instituicao_financeira": name, "cnpj_if": cnpj}
    )
    return select_columns(cleaned_df, [*QUARTER_COLUMNS, *also])


def build_wide_report(inputs: WideReportInputs, output_dir: str) -> DataFrame:
    """Overwrite ``rated_banks`` (JSON documents) and ``report`` (Parquet) under ``output_dir``, and return the report.

    Banks are joined to the first quarter before the pivot, so the cross product of quarters comes last and is never shuffled.
    """
    spark = inputs.banks.sparkSession
    stored_banks = store(rated_banks(inputs))
    is_first_quarter = col("source_file") == next(iter(_QUARTER_PREFIXES))
    first_quarter_df = inputs.complaints.filter(is_first_quarter).withColumn(
        "nome", strip_marker("instituicao", REPORTED_MARKER)
    )
    bank_struct = struct(
        *(name for name in REPORT_COLUMNS if name not in QUARTER_COLUMNS)
    ).alias("bank")
    enriched_df = join_lookup(first_quarter_df, stored_banks, ["nome"]).select(
        *inputs.complaints.columns, bank_struct
    )
    quarters_df = enriched_df.unionByName(
        inputs.complaints.filter(~is_first_quarter), allowMissingColumns=True
    )
    pivoted_df = pivot_quarters(quarters_df, also=["bank"]).select(
        "bank.*", *QUARTER_COLUMNS
    )
    report_df, _ = run_concurrently(
        spark,
        lambda: write_table(pivoted_df, f"{output_dir}/report"),
        lambda: write_json_blocks(stored_banks.table, f"{output_dir}/rated_banks"),
    )
    return report_df


def export_rated_banks(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with the rated banks as JSON documents and read them back."""
    rated_banks_df = rated_banks(read_inputs_from_tables(spark, data_dir))
    write_json_blocks(rated_banks_df, output_dir)
    return read_json_blocks(spark, output_dir, rated_banks_df.schema)


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 77-column table of bank attributes, reconciled employer ratings and seven measures for seven quarters."""
    return build_wide_report(
        read_inputs_from_tables(spark, data_dir), new_scratch_path(spark, "wide-report")
    )


def bank_employer_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry joined to the reconciled employer ratings as JSON documents of up to 1,000 rows."""
    return export_rated_banks(spark, data_dir, new_scratch_path(spark, "rated-banks"))


def complaints_widen_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the seven published quarters into columns for each institution that appears in all of them."""
    complaints_df = read_table(spark, data_dir, "complaints")
    return pivot_quarters(
        complaints_df.select("source_file", *COMPLAINTS_LAYOUT.all_typed())
    )


def quarter_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the institutions that the wide report drops or duplicates, with the published files that miss or repeat them."""
    counts_by_file = {
        file_name: count_if(col("source_file") == file_name)
        for file_name in sorted(PUBLISHED_FILES)
    }

    def concat_matching_files(predicate) -> Column:
        return concat_ws(
            ",",
            *(
                when(predicate(count), file_name)
                for file_name, count in counts_by_file.items()
            ),
        )

    return (
        drop_null_or_empty(read_table(spark, data_dir, "complaints"), "instituicao")
        .groupBy("instituicao")
        .agg(
            sum((count > 0).cast("int") for count in counts_by_file.values()).alias(
                "files_present"
            ),
            concat_matching_files(lambda count: count == 0).alias("missing_files"),
            concat_matching_files(lambda count: count > 1).alias("repeated_files"),
            count_if(~is_published()).alias("resent_lines"),
        )
        .filter(
            (col("files_present") > 0)
            & (concat("missing_files", "repeated_files") != "")
        )
    )


_NULLIFY_EMPTY_STRINGS_SQL = (
    f"SELECT line_id, {sql.nullif_empty(EMPLOYERS_LAYOUT.names)}"
)

RATED_BANKS_SQL = f"""
WITH base AS ({_NULLIFY_EMPTY_STRINGS_SQL} FROM ratings_base), compare AS ({_NULLIFY_EMPTY_STRINGS_SQL} FROM ratings_compare)
SELECT {", ".join(RATED_BANK_COLUMNS)}
FROM (SELECT nullif(segmento, '') AS segmento, {sql.typed(BANKS_LAYOUT["cnpj"])} AS cnpj,
             {sql.trim_sql(sql.unmarked("nome", REGISTRY_MARKER), "control")} AS nome_novo FROM banks)
JOIN ({RECONCILED_SQL}) ON nome_novo = nome"""

_QUARTER_TABLES = [
    f"(FROM c WHERE source_file = '{file_name}') {prefix}"
    for file_name, prefix in _QUARTER_PREFIXES.items()
]

PIVOTED_QUARTERS_SQL = f"""
WITH c AS (SELECT source_file, {sql.all_typed(COMPLAINTS_LAYOUT)} FROM complaints WHERE instituicao <> '')
SELECT q2021_1.categoria, q2021_1.tipo, q2021_1.cnpj_if::DOUBLE AS cnpj_if, q2021_1.indice,
       {", ".join(f"{prefix}.{name} AS {prefix}_{name}" for prefix in _QUARTER_PREFIXES.values() for name in MEASURE_COLUMNS)},
       {sql.trim_sql(sql.unmarked("instituicao", REPORTED_MARKER), "control")} AS instituicao_financeira
FROM {_QUARTER_TABLES[0]} {sql.format_each("JOIN {0} USING (instituicao)", _QUARTER_TABLES[1:], " ")}"""

WIDE_REPORT_SQL = f"""
SELECT {", ".join(REPORT_COLUMNS)}
FROM ({RATED_BANKS_SQL}) JOIN ({PIVOTED_QUARTERS_SQL}) ON nome = instituicao_financeira"""

COVERAGE_GAPS_SQL = f"""
WITH expected AS (
    SELECT instituicao, unnest({list(PUBLISHED_FILES)}) AS source_file,
           count(*) FILTER (NOT {sql.IS_PUBLISHED}) AS resent
    FROM complaints WHERE instituicao <> '' GROUP BY 1 HAVING bool_or({sql.IS_PUBLISHED}))
SELECT instituicao, count(n)::INT AS files_present,
       coalesce(string_agg(source_file, ',' ORDER BY source_file) FILTER (n IS NULL), '') AS missing_files,
       coalesce(string_agg(source_file, ',' ORDER BY source_file) FILTER (n > 1), '') AS repeated_files,
       max(resent) AS resent_lines
FROM expected LEFT JOIN (SELECT instituicao, source_file, count(*) AS n FROM complaints GROUP BY ALL)
  USING (instituicao, source_file)
GROUP BY 1 HAVING bool_or(n IS DISTINCT FROM 1)"""
