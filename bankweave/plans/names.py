"""Prepare registry and complaint names as input for the linking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from bankweave import sql_terms as sql
from bankweave.domain import (
    BANKS_LAYOUT,
    MATCH_THRESHOLD,
    REGISTRY_MARKER,
    REPORTED_MARKER,
    clean_registry_name,
    clean_reported_name,
)
from bankweave.functions.text import TRIMMED_CODE_POINTS, remove_marker, trim_text
from bankweave.operators.fuzzy import fuzzy_join, match_names
from bankweave.operators.ranking import first_per_key
from bankweave.sources.tables import read_table


def extract_reported_names(complaints: DataFrame) -> DataFrame:
    """Return the ``clean_name`` of every complaint row, including nulls and duplicates."""
    return complaints.select(clean_reported_name().alias("clean_name"))


def count_names(names: DataFrame) -> DataFrame:
    """Return each distinct non-null ``clean_name`` with its ``line_count``."""
    return (
        names.groupBy("clean_name")
        .agg(count("clean_name").alias("line_count"))
        .filter(col("line_count") > 0)
    )


def deduplicate_registry_by_name(banks: DataFrame) -> DataFrame:
    """Return the first registry row for each cleaned ``bank_name``, with its CNPJ parsed."""
    typed_banks = banks.select(
        clean_registry_name().alias("bank_name"), "line_id", *BANKS_LAYOUT.all_typed()
    )
    return first_per_key(
        typed_banks.dropna(subset="bank_name"), ["bank_name"], ["line_id"]
    )


def match_banks(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the best lookup row (``match``) and its ``score`` for each distinct ``clean_name`` that has a match."""
    return match_names(
        records, lookup, "clean_name", "banco_ds_nome", ["banco_id"], MATCH_THRESHOLD
    )


def link_to_banks(
    records: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Fuzzy join records to the bank lookup table on ``clean_name``, adding ``match`` and ``score``."""
    return fuzzy_join(
        records,
        lookup,
        "clean_name",
        "banco_ds_nome",
        ["banco_id"],
        MATCH_THRESHOLD,
        how,
    )


def read_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_lookup").select("banco_ds_nome")


def name_cleaning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three trim modes used by the jobs to every distinct name, to show where the results differ."""

    def count_and_remove_marker(table: str, name_column: str, marker: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        names = df.select(
            lit(table).alias("source_table"), col(name_column).alias("raw_name")
        )
        name_counts = (
            names.dropna()
            .groupBy("source_table", "raw_name")
            .agg(count("*").alias("line_count"))
        )
        return name_counts.withColumn("unmarked", remove_marker("raw_name", marker))

    all_names = count_and_remove_marker("banks", "nome", REGISTRY_MARKER).union(
        count_and_remove_marker("complaints", "instituicao", REPORTED_MARKER)
    )
    return all_names.withColumns(
        {f"{mode}_trimmed": trim_text("unmarked", mode) for mode in TRIMMED_CODE_POINTS}
    )


CLEANING_VARIANTS_SQL = f"""
SELECT *, {", ".join(f"{sql.trim_sql('unmarked', mode)} AS {mode}_trimmed" for mode in TRIMMED_CODE_POINTS)}
FROM (SELECT 'banks' AS source_table, nome AS raw_name, count(*) AS line_count,
             {sql.unmarked("nome", REGISTRY_MARKER)} AS unmarked FROM banks GROUP BY nome
      UNION ALL
      SELECT 'complaints', instituicao, count(*), {sql.unmarked("instituicao", REPORTED_MARKER)}
      FROM complaints GROUP BY instituicao)
WHERE raw_name IS NOT NULL"""
