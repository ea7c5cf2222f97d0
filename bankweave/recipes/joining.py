"""Examples of joining, diffing, pivoting and enriching tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankweave import sql_terms as sql
from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    LOOKUP_VALUE_COLUMNS,
    MATCH_THRESHOLD,
    PUBLISHED_FILES,
    clean_registry_name,
)
from bankweave.operators.diff import diff_rows
from bankweave.operators.fields import count_records
from bankweave.operators.fuzzy import fuzzy_join
from bankweave.operators.joins import (
    append_match_columns,
    merge_match_columns,
    join_on,
    join_using,
    lookup_first,
)
from bankweave.operators.ranking import best_per_key
from bankweave.operators.widen import pivot_periods
from bankweave.plans.complaint_history import get_latest_complaints
from bankweave.plans.lookup import (
    ONE_BANK_PER_NAME_SQL,
    UPDATED_LOOKUP_SQL,
    apply_changes,
    one_bank_per_name,
    read_lookup_and_changes,
)
from bankweave.sources.tables import read_ratings, read_table

QUARTER_PREFIXES = {quarter: f"q{quarter}" for quarter in PUBLISHED_FILES.values()}


def registry_beside_trusted_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the registry to the trusted banks on the cleaned name, keeping both join key columns."""
    registry_df = read_table(spark, data_dir, "banks").withColumn(
        "nome", clean_registry_name()
    )
    return join_on(
        registry_df,
        one_bank_per_name(read_table(spark, data_dir, "bank_lookup")),
        ["nome"],
        ["banco_ds_nome"],
    )


def registry_with_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the registry to its rating counts (``records``), keeping a single join key column."""
    registry_df = read_table(spark, data_dir, "banks").withColumn(
        "nome", clean_registry_name()
    )
    return join_using(
        registry_df, count_records(read_ratings(spark, data_dir), ["nome"]), ["nome"]
    )


def current_figures_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest complaint and client totals by quarter, for institutions that reported in all seven quarters."""
    latest_df = get_latest_complaints(read_table(spark, data_dir, "complaints"))
    measures = ["qtd_total", "clientes_total"]
    return pivot_periods(
        latest_df,
        "clean_name",
        "year_quarter",
        QUARTER_PREFIXES,
        measures,
        ["categoria"],
        duplicates="error",
    )


def bank_table_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each bank as identical, changed, new or deleted after applying the change feed."""
    lookup_df, changes_df = read_lookup_and_changes(spark, data_dir)
    return diff_rows(
        lookup_df,
        apply_changes(lookup_df, changes_df),
        ["banco_id"],
        LOOKUP_VALUE_COLUMNS,
        row_id="banco_id",
    )


def ratings_linked_to_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy join each employer rating to the trusted bank that best matches its supplier-provided bank name."""
    ratings_df = read_ratings(spark, data_dir).select(
        "employer_name", clean_registry_name().alias("clean_name")
    )
    banks_df = read_table(spark, data_dir, "bank_lookup")
    matched_df = fuzzy_join(
        ratings_df,
        banks_df,
        "clean_name",
        "banco_ds_nome",
        ["banco_id"],
        MATCH_THRESHOLD,
    )
    return matched_df.select("employer_name", "clean_name", "match.banco_id", "score")


def complaints_with_bank_of_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first trusted bank for each complaint row by CNPJ, so duplicate keys cause no fan-out."""
    complaints_df = read_table(spark, data_dir, "complaints").select(
        "line_id", COMPLAINTS_LAYOUT.typed("cnpj_if")
    )
    matched_df = lookup_first(
        complaints_df,
        read_table(spark, data_dir, "bank_lookup"),
        "cnpj_if",
        "banco_nr_cnpj",
        ["banco_id"],
    )
    return matched_df.select("line_id", "match.*")


def complaints_with_registry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join complaints to the first registry row with the same raw name and append its three columns."""
    complaints_df = read_table(spark, data_dir, "complaints").select(
        COMPLAINTS_LAYOUT.names
    )
    registry_df = read_table(spark, data_dir, "banks").select(
        *BANKS_LAYOUT.names, "line_id"
    )
    return append_match_columns(
        lookup_first(complaints_df, registry_df, "instituicao", "nome", ["line_id"])
    )


def changes_with_original_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to an existing bank with the original values in place of the new ones, as for a rollback."""
    lookup_df, changes_df = read_lookup_and_changes(spark, data_dir)
    return merge_match_columns(
        lookup_first(changes_df, lookup_df, "banco_id", "banco_id", ["banco_id"])
    )


def surest_employer_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employer with the highest ``match_percent`` per bank name, breaking ties by ascending employer name."""
    ratings_df = read_ratings(spark, data_dir).select(
        "nome", "employer_name", EMPLOYERS_LAYOUT.typed("match_percent")
    )
    return best_per_key(
        ratings_df.dropna(), ["nome"], "match_percent", ["employer_name"]
    )


_CLEAN_REGISTRY_SQL = (
    f"(SELECT * REPLACE ({sql.clean_registry_name()} AS nome) FROM banks)"
)

REGISTRY_TRUSTED_JOIN_SQL = f"SELECT * FROM {_CLEAN_REGISTRY_SQL} JOIN ({ONE_BANK_PER_NAME_SQL}) ON nome = banco_ds_nome"

RATING_COUNTS_SQL = f"""
SELECT nome, line_id, source_file, segmento, cnpj, records
FROM {_CLEAN_REGISTRY_SQL} JOIN (SELECT nome, count(*) AS records FROM {sql.ALL_RATINGS} GROUP BY 1) USING (nome)"""

_METRICS_TEMPLATE = (
    "{0}.qtd_total AS {0}_qtd_total, {0}.clientes_total AS {0}_clientes_total"
)
_FIRST_QUARTER, *_LATER_QUARTERS = QUARTER_PREFIXES.values()

PIVOTED_METRICS_SQL = f"""
WITH c AS {sql.LATEST_COMPLAINTS}
SELECT clean_name, {_FIRST_QUARTER}.categoria, {sql.format_each(_METRICS_TEMPLATE, QUARTER_PREFIXES.values())}
FROM c {_FIRST_QUARTER} {" ".join(f"JOIN c {prefix} USING (clean_name)" for prefix in _LATER_QUARTERS)}
WHERE {" AND ".join(f"{prefix}.year_quarter = '{quarter}'" for quarter, prefix in QUARTER_PREFIXES.items())}"""

NET_CHANGES_SQL = f"""
SELECT b.banco_id AS base_banco_id, c.banco_id AS compare_banco_id,
       {sql.format_each("CASE WHEN c.banco_id IS NULL THEN b.{0} ELSE c.{0} END AS {0}", LOOKUP_VALUE_COLUMNS)},
       CASE WHEN b.banco_id IS NULL THEN 'new' WHEN c.banco_id IS NULL THEN 'deleted'
            WHEN {sql.format_each("b.{0} IS NOT DISTINCT FROM c.{0}", LOOKUP_VALUE_COLUMNS, " AND ")} THEN 'identical'
            ELSE 'changed' END AS flagfield
FROM bank_lookup b FULL JOIN ({UPDATED_LOOKUP_SQL}) c ON b.banco_id = c.banco_id"""

LINKED_RATINGS_SQL = f"""
WITH r AS (SELECT employer_name, {sql.clean_registry_name()} AS clean_name FROM {sql.ALL_RATINGS})
SELECT employer_name, clean_name, banco_id, score
FROM r JOIN {sql.best_match_sql("SELECT clean_name FROM r")} ON probe = clean_name"""

BANK_BY_CNPJ_SQL = f"""
SELECT line_id, b.* FROM complaints
JOIN (FROM bank_lookup QUALIFY row_number() OVER (PARTITION BY banco_nr_cnpj ORDER BY banco_id) = 1) b
  ON banco_nr_cnpj = {sql.typed(COMPLAINTS_LAYOUT["cnpj_if"])}"""

WITH_REGISTRY_FIELDS_SQL = f"""
SELECT {", ".join(COMPLAINTS_LAYOUT.names + BANKS_LAYOUT.names)} FROM complaints
JOIN (FROM banks QUALIFY row_number() OVER (PARTITION BY nome ORDER BY line_id) = 1) ON nome = instituicao"""

ORIGINAL_VALUES_SQL = """
SELECT change_id, changed_at, change_type, b.* FROM lookup_changes c JOIN bank_lookup b ON b.banco_id = c.banco_id"""

BEST_EMPLOYER_MATCH_SQL = f"""
SELECT nome, employer_name, match_percent FROM (SELECT {sql.all_typed(EMPLOYERS_LAYOUT)} FROM {sql.ALL_RATINGS})
WHERE nome IS NOT NULL AND employer_name IS NOT NULL AND match_percent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nome ORDER BY match_percent DESC, employer_name) = 1"""
