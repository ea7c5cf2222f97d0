"""Reconcile the two overlapping extracts of the employer rating site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from bankweave import sql_terms as sql
from bankweave.domain import EMPLOYERS_LAYOUT, PERCENTAGE_COLUMNS
from bankweave.functions.numbers import parse_number
from bankweave.layout import Field
from bankweave.operators.diff import BASE, COMPARE, diff_rows, pair_rows
from bankweave.sources.tables import read_table

EMPLOYER_KEY = ["employer_name", "nome"]
# Only these columns are used for change detection; the seven rating columns are ignored.
COMPARED_COLUMNS = [
    "reviews_count",
    "culture_count",
    "salaries_count",
    "benefits_count",
    *PERCENTAGE_COLUMNS,
    "match_percent",
]

_VALUE_FIELDS = [field for field in EMPLOYERS_LAYOUT if field.name not in EMPLOYER_KEY]


def reconcile_ratings(base: DataFrame, compare: DataFrame) -> DataFrame:
    """Merge two extracts, each with ``line_id`` and the typed employer fields, and add the ``flagfield`` change flag."""
    return diff_rows(base, compare, EMPLOYER_KEY, COMPARED_COLUMNS, row_id="line_id")


def typed_ratings(extract: DataFrame) -> DataFrame:
    return extract.select("line_id", *EMPLOYERS_LAYOUT.all_typed())


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings_base"), read_table(
        spark, data_dir, "ratings_compare"
    )


def ratings_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two employer extracts by key and flag each row as identical, changed, new or deleted."""
    return reconcile_ratings(*map(typed_ratings, read_extracts(spark, data_dir)))


def ratings_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that differs between paired employer rows, including fields that do not affect the change flag."""

    def compare_field(field: Field) -> Column:
        old_text = col(BASE)[field.name]
        new_text = col(COMPARE)[field.name]
        is_equal = old_text.eqNullSafe(new_text)
        if field.notation:
            old_value, new_value = (
                parse_number(text, field.notation, on_error="null")
                for text in (old_text, new_text)
            )
            is_equal |= old_value.eqNullSafe(new_value)
        field_name = lit(field.name).alias("field_name")
        return struct(
            field_name,
            old_text.alias("old_text"),
            new_text.alias("new_text"),
            is_equal.alias("equal"),
        )

    pairs = pair_rows(
        *read_extracts(spark, data_dir), EMPLOYER_KEY, ["line_id"]
    ).dropna()
    id_columns = [
        col(f"{side}.line_id").alias(f"{side}_line_id") for side in (BASE, COMPARE)
    ]
    affects_flag = col("field_name").isin(COMPARED_COLUMNS).alias("affects_flag")
    return (
        pairs.select(*id_columns, inline(array(*map(compare_field, _VALUE_FIELDS))))
        .filter(~col("equal"))
        .select(
            "base_line_id",
            "field_name",
            "compare_line_id",
            "old_text",
            "new_text",
            affects_flag,
        )
    )


_ROW_NUMBER_SQL = "SELECT *, row_number() OVER (PARTITION BY employer_name, nome ORDER BY line_id) AS n"
_JOIN_CONDITION_SQL = sql.format_each(
    "b.{0} IS NOT DISTINCT FROM c.{0}", [*EMPLOYER_KEY, "n"], " AND "
)

# Expects the tables ``base`` and ``compare``.
RECONCILED_SQL = f"""
SELECT b.line_id AS base_line_id, c.line_id AS compare_line_id,
       {sql.format_each("CASE WHEN c.line_id IS NULL THEN b.{0} ELSE c.{0} END AS {0}", EMPLOYERS_LAYOUT.names)},
       CASE WHEN b.line_id IS NULL THEN 'new' WHEN c.line_id IS NULL THEN 'deleted'
            WHEN {sql.format_each("b.{0} IS NOT DISTINCT FROM c.{0}", COMPARED_COLUMNS, " AND ")} THEN 'identical'
            ELSE 'changed' END AS flagfield
FROM ({_ROW_NUMBER_SQL} FROM (SELECT line_id, {sql.all_typed(EMPLOYERS_LAYOUT)} FROM base)) b
FULL JOIN ({_ROW_NUMBER_SQL} FROM (SELECT line_id, {sql.all_typed(EMPLOYERS_LAYOUT)} FROM compare)) c ON {_JOIN_CONDITION_SQL}"""

RATINGS_DIFF_SQL = f"WITH base AS (FROM ratings_base), compare AS (FROM ratings_compare) {RECONCILED_SQL}"

_NUMBERED_CTES_SQL = f"WITH b AS ({_ROW_NUMBER_SQL} FROM ratings_base), c AS ({_ROW_NUMBER_SQL} FROM ratings_compare)"

FIELD_CHANGES_SQL = _NUMBERED_CTES_SQL + " UNION ALL".join(
    f"""
    SELECT b.line_id AS base_line_id, '{field.name}' AS field_name, c.line_id AS compare_line_id,
           b.{field.name} AS old_text, c.{field.name} AS new_text, {field.name in COMPARED_COLUMNS} AS affects_flag
    FROM b JOIN c ON {_JOIN_CONDITION_SQL}
    WHERE {sql.typed(field, f"b.{field.name}")} IS DISTINCT FROM {sql.typed(field, f"c.{field.name}")}"""
    for field in _VALUE_FIELDS
)
