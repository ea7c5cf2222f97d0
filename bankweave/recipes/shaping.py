"""Examples of selecting, renaming and deriving columns, and of filtering, unioning and counting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankweave import sql_terms as sql
from bankweave.domain import (
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    MATCH_THRESHOLD,
    MEASURE_COLUMNS,
    RATING_COLUMNS,
    REGISTRY_MARKER,
    clean_registry_name,
)
from bankweave.operators import fields
from bankweave.plans.link_audit import PAIR_SCORES_SQL, clean_pair_score
from bankweave.plans.ratings import typed_ratings
from bankweave.sources.tables import read_table
from bankweave.streaming.messages import HEADER_PREFIX


def complaint_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that identify the institution in each complaint row."""
    complaints_df = read_table(spark, data_dir, "complaints")
    return fields.select_columns(
        complaints_df, ["instituicao", "cnpj_if", "tipo", "line_id"]
    )


def complaints_under_registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the complaint CNPJ and name columns to match the registry, so they can serve as shared join keys."""
    return fields.rename_columns(
        read_table(spark, data_dir, "complaints"),
        {"cnpj_if": "cnpj", "instituicao": "nome"},
    )


def reported_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the seven measure columns to avoid name collisions when joined to another version of them."""
    measures_df = read_table(spark, data_dir, "complaints").select(
        "line_id", *MEASURE_COLUMNS
    )
    return fields.prefix_measures(measures_df, "reported", MEASURE_COLUMNS)


def registry_with_group_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the registry names in place and flag those that had the conglomerate marker."""
    derived_cols = {
        "nome": clean_registry_name(),
        "is_group": col("nome").contains(REGISTRY_MARKER),
    }
    return fields.derive_columns(read_table(spark, data_dir, "banks"), derived_cols)


def bank_numbers_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bank lookup's CNPJ to string to match the delivery table schema."""
    return fields.cast_columns(
        read_table(spark, data_dir, "bank_lookup"), {"banco_nr_cnpj": "string"}
    )


def numbered_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop complaint rows with a null CNPJ. Whitespace-only values are kept."""
    return fields.drop_null_keys(read_table(spark, data_dir, "complaints"), ["cnpj_if"])


def named_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop complaint rows with a null or empty institution name."""
    return fields.drop_null_or_empty(
        read_table(spark, data_dir, "complaints"), "instituicao"
    )


def queue_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the header records interleaved with the queue messages."""
    return fields.drop_header_records(
        read_table(spark, data_dir, "queue_messages"), "message_body", HEADER_PREFIX
    )


def matching_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name pairs whose similarity score meets the match threshold."""
    scored_df = read_table(spark, data_dir, "name_reviews").select(
        "pair_id", clean_pair_score().alias("clean_score")
    )
    return fields.filter_by_score(scored_df, "clean_score", MATCH_THRESHOLD)


def distinct_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complaint rows to remove resent copies."""
    return fields.drop_duplicate_rows(
        read_table(spark, data_dir, "complaints").select(COMPLAINTS_LAYOUT.names)
    )


def lines_per_complaint_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaint records per source file."""
    return fields.count_records(
        read_table(spark, data_dir, "complaints"), ["source_file"]
    )


def all_known_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union segment and name from the registry and the trusted table by position, keeping duplicates."""
    registry_df = read_table(spark, data_dir, "banks").select("segmento", "nome")
    trusted_df = read_table(spark, data_dir, "bank_lookup").select(
        "banco_ds_segmento", "banco_ds_nome"
    )
    return fields.union_sources(registry_df, trusted_df)


def overall_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each overall rating minus the mean of the six detailed ratings, using two formula strings."""
    formulas = [
        fields.ColumnFormula(
            "detailed_mean", f"({' + '.join(RATING_COLUMNS[1:])}) / 6", "double"
        ),
        fields.ColumnFormula("overall_gap", "geral - detailed_mean", "double"),
    ]
    ratings_df = typed_ratings(read_table(spark, data_dir, "ratings_base"))
    return fields.apply_formulas(ratings_df, formulas).select(
        "line_id", "detailed_mean", "overall_gap"
    )


COMPLAINT_IDENTITIES_SQL = "SELECT instituicao, cnpj_if, tipo, line_id FROM complaints"

RENAMED_COMPLAINTS_SQL = (
    "SELECT * RENAME (cnpj_if AS cnpj, instituicao AS nome) FROM complaints"
)

REPORTED_MEASURES_SQL = f"SELECT line_id, {sql.format_each('{0} AS reported_{0}', MEASURE_COLUMNS)} FROM complaints"

GROUP_FLAG_SQL = f"""
SELECT * REPLACE ({sql.clean_registry_name()} AS nome), contains(nome, '{REGISTRY_MARKER}') AS is_group FROM banks"""

CNPJ_AS_STRING_SQL = (
    "SELECT * REPLACE (banco_nr_cnpj::VARCHAR AS banco_nr_cnpj) FROM bank_lookup"
)

COMPLAINTS_WITH_CNPJ_SQL = "SELECT * FROM complaints WHERE cnpj_if IS NOT NULL"

COMPLAINTS_WITH_NAME_SQL = "SELECT * FROM complaints WHERE instituicao <> ''"

QUEUE_WITHOUT_HEADERS_SQL = (
    "SELECT * FROM queue_messages WHERE NOT starts_with(message_body, 'Ano;')"
)

MATCHING_PAIRS_SQL = (
    f"SELECT pair_id, clean_score FROM ({PAIR_SCORES_SQL}) WHERE is_match"
)

DISTINCT_LINES_SQL = (
    f"SELECT DISTINCT {', '.join(COMPLAINTS_LAYOUT.names)} FROM complaints"
)

LINES_PER_FILE_SQL = (
    "SELECT source_file, count(*) AS records FROM complaints GROUP BY 1"
)

ALL_KNOWN_BANKS_SQL = """
SELECT segmento, nome FROM banks UNION ALL SELECT banco_ds_segmento, banco_ds_nome FROM bank_lookup"""

RATING_GAP_SQL = f"""
SELECT line_id, ({" + ".join(RATING_COLUMNS[1:])}) / 6 AS detailed_mean, geral - detailed_mean AS overall_gap
FROM (SELECT line_id, {sql.all_typed(EMPLOYERS_LAYOUT)} FROM ratings_base)"""
