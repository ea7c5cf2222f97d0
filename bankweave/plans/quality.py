"""Data quality checks for the batch sources: raw column profiling, validation rules and derived check columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from bankweave import sql_terms as sql
from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    REPORTED_MARKER,
    clean_reported_name,
    year_quarter,
)
from bankweave.functions.numbers import (
    compare_with_fraction,
    is_invalid_number,
    normalize_number,
)
from bankweave.layout import Layout
from bankweave.operators.fields import (
    ColumnFormula,
    apply_formulas,
    computed_once,
    union_sources,
)
from bankweave.sinks.files import write_table
from bankweave.sources.tables import read_table
from bankweave.workspace import cached, new_scratch_path

PROFILED_TABLES = {
    "banks": BANKS_LAYOUT,
    "ratings_base": EMPLOYERS_LAYOUT,
    "ratings_compare": EMPLOYERS_LAYOUT,
    "complaints": COMPLAINTS_LAYOUT,
}

STANDARD_FORMULAS = [
    ColumnFormula("regulated", "qtd_procedentes + qtd_outras", "bigint"),
    ColumnFormula("upheld_share", "try_divide(qtd_procedentes, qtd_total)", "double"),
    ColumnFormula(
        "upheld_per_million",
        "try_divide(1e6 * qtd_procedentes, clientes_total)",
        "double",
    ),
    ColumnFormula("is_group", f"contains(instituicao, '{REPORTED_MARKER}')", "boolean"),
    ColumnFormula(
        "nome_novo",
        rf"regexp_replace(replace(instituicao, '{REPORTED_MARKER}'), r'\A[\x00-\x20]+|[\x00-\x20]+\z', '')",
        "string",
    ),
]


class ValidationRule(NamedTuple):
    name: str
    field: str
    broken: Column


def profile_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute exact counts for each raw column of the layout in one scan. Each distinct value is checked only once."""
    unpivoted = df.select(
        posexplode(array(*layout.names)).alias("position", "value"),
        lit(1).alias("lines"),
    )
    # Add a zero-count row per column so that every column appears in the profile even when the table is empty.
    zero_count_rows = df.sparkSession.range(len(layout), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    value_counts = (
        unpivoted.union(zero_count_rows)
        .groupBy("position", "value")
        .agg(F.sum("lines").alias("lines"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(col("lines") * condition.cast("int"))

    value = col("value")
    position = col("position")
    is_blank = trim(value).eqNullSafe("")
    invalid_number_checks = (
        when(
            position == layout.names.index(field.name),
            is_invalid_number(value, field.notation),
        )
        for field in layout.numbers
    )
    return value_counts.groupBy(
        get(lit(layout.names), position).alias("column_name")
    ).agg(
        F.sum("lines").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(is_blank).alias("space_values"),
        count_rows_where(~is_blank & ~trim(value).eqNullSafe(value)).alias(
            "padded_values"
        ),
        count_rows_where(coalesce(*invalid_number_checks, lit(None))).alias(
            "bad_values"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def build_complaint_rules() -> list[ValidationRule]:
    """Build the validation rules, which expect the raw columns and a ``typed`` struct of their parsed values."""
    typed = col("typed")
    expected_total = typed.qtd_procedentes + typed.qtd_outras + typed.qtd_nao_reguladas
    return [
        ValidationRule("no_name", "instituicao", clean_reported_name().isNull()),
        ValidationRule("no_quarter", "trimestre", year_quarter().isNull()),
        *(
            ValidationRule(
                "bad_number", f.name, typed[f.name].isNull() & (trim(f.name) != "")
            )
            for f in COMPLAINTS_LAYOUT.numbers
        ),
        ValidationRule("sum_mismatch", "qtd_total", typed.qtd_total != expected_total),
        ValidationRule(
            "index_mismatch",
            "indice",
            _has_index_mismatch(
                typed.indice, typed.qtd_procedentes, typed.clientes_total
            ),
        ),
    ]


def validate_complaints(complaints: DataFrame, root: str) -> DataFrame:
    """Overwrite the ``accepted`` (typed) and ``quarantine`` tables under ``root``, and return the latter.

    Quarantined rows keep their raw values. Their ``broken`` column lists each violated rule with its field and raw text.
    """
    rules = build_complaint_rules()
    metadata_columns = [
        name for name in complaints.columns if name not in COMPLAINTS_LAYOUT.names
    ]
    violation_flags = array(*(rule.broken.eqNullSafe(True) for rule in rules))
    raw_if_invalid = when(
        array_contains("verdicts", True), struct("verdicts", *COMPLAINTS_LAYOUT.names)
    ).alias("raw")
    validated = (
        computed_once(
            complaints.withColumn("typed", struct(*COMPLAINTS_LAYOUT.all_typed())),
            ["typed"],
        )
        .withColumn("verdicts", violation_flags)
        .select(*metadata_columns, "typed.*", raw_if_invalid)
    )

    def build_violation(rule_index: int, rule: ValidationRule) -> Column:
        rule_columns = lit(rule.name).alias("rule_name"), lit(rule.field).alias(
            "field_name"
        )
        return when(
            col("raw.verdicts")[rule_index],
            struct(*rule_columns, col("raw")[rule.field].alias("found_text")),
        )

    violations = array_compact(
        array(*(build_violation(*indexed_rule) for indexed_rule in enumerate(rules)))
    ).alias("broken")
    with cached(validated):
        write_table(validated.filter(isnull("raw")).drop("raw"), f"{root}/accepted")
        quarantined = (
            validated.filter(isnotnull("raw"))
            .select(*metadata_columns, "raw.*", violations)
            .drop("verdicts")
        )
        return write_table(quarantined, f"{root}/quarantine")


def evaluate_formulas(
    complaints: DataFrame, formulas: Sequence[ColumnFormula]
) -> DataFrame:
    """Return ``line_id`` and the result of each formula, evaluated on parsed numeric columns and raw text columns."""
    evaluated = apply_formulas(
        complaints.select("line_id", *COMPLAINTS_LAYOUT.all_typed()), formulas
    )
    return evaluated.select(
        "line_id", *dict.fromkeys(formula.name for formula in formulas)
    )


def _has_index_mismatch(
    index: Column, upheld_count: Column, client_count: Column
) -> Column:
    """Check whether the index differs from upheld complaints per million clients by more than 0.01.

    Compares doubles, falling back to exact arithmetic when the difference is within floating-point error of 0.01.
    """
    excess = F.abs(index - 1e6 * upheld_count / client_count) - 0.01
    epsilon = 1e-12 * (1 + index)
    index_text = normalize_number("indice", COMPLAINTS_LAYOUT["indice"].notation)
    scaled_numerator = upheld_count.cast("decimal(15,0)") * 100_000_000
    above_upper_bound = (
        compare_with_fraction(
            index_text, scaled_numerator + client_count, 100 * client_count
        )
        > 0
    )
    below_lower_bound = (
        compare_with_fraction(
            index_text, scaled_numerator - client_count, 100 * client_count
        )
        < 0
    )
    return when(
        client_count > 0,
        when(F.abs(excess) <= epsilon, above_upper_bound | below_lower_bound).otherwise(
            excess > 0
        ),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the batch sources, before types and join keys are declared."""
    return union_sources(
        *(
            profile_columns(read_table(spark, data_dir, table), layout).select(
                lit(table).alias("table_name"), "*"
            )
            for table, layout in PROFILED_TABLES.items()
        )
    )


def complaints_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complaints into accepted and quarantined rows, and list every format or arithmetic rule violation."""
    quarantine = validate_complaints(
        read_table(spark, data_dir, "complaints"), new_scratch_path(spark, "validated")
    )
    return quarantine.select("line_id", inline("broken"))


def complaint_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard row-level formulas, given as SQL expressions, into columns of their declared types."""
    return evaluate_formulas(
        read_table(spark, data_dir, "complaints"), STANDARD_FORMULAS
    )


COLUMN_PROFILE_SQL = " UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_values, count(*) FILTER (trim(v, ' ') = '') AS space_values,
           count(*) FILTER (trim(v, ' ') NOT IN ('', v)) AS padded_values,
           CASE WHEN {bool(field.notation)}
                THEN count(*) FILTER (trim(v, ' ') <> '' AND {sql.typed(field, "v")} IS NULL) END AS bad_values,
           count(DISTINCT v) AS distinct_values, max(length(v))::INT AS max_length
    FROM (SELECT {field.name} AS v FROM {table})"""
    for table, layout in PROFILED_TABLES.items()
    for field in layout
)

_TYPED_FIELD_SQL = {field.name: sql.typed(field) for field in COMPLAINTS_LAYOUT.numbers}
_EXACT_INDEX_SQL = sql.typed(COMPLAINTS_LAYOUT["indice"], data_type="decimal(38, 9)")
_RULES = [
    ("no_name", "instituicao", "clean_name IS NULL"),
    ("no_quarter", "trimestre", "year_quarter IS NULL"),
    *(
        ("bad_number", name, f"trim({name}, ' ') <> '' AND {typed_sql} IS NULL")
        for name, typed_sql in _TYPED_FIELD_SQL.items()
    ),
    (
        "sum_mismatch",
        "qtd_total",
        "{qtd_total} <> {qtd_procedentes} + {qtd_outras} + {qtd_nao_reguladas}".format(
            **_TYPED_FIELD_SQL
        ),
    ),
    (
        "index_mismatch",
        "indice",
        "{clientes_total} > 0 AND 100 * abs({0} * {clientes_total} - 1000000 * {qtd_procedentes}::HUGEINT)"
        " > {clientes_total}".format(_EXACT_INDEX_SQL, **_TYPED_FIELD_SQL),
    ),
]

RULE_VIOLATIONS_SQL = f"WITH c AS {sql.KEYED_COMPLAINTS} " + " UNION ALL ".join(
    f"SELECT line_id, '{rule}' AS rule_name, '{name}' AS field_name, {name} AS found_text FROM c WHERE {condition}"
    for rule, name, condition in _RULES
)

STANDARD_FORMULAS_SQL = f"""
SELECT line_id, qtd_procedentes + qtd_outras AS regulated, qtd_procedentes / nullif(qtd_total, 0) AS upheld_share,
       1e6 * qtd_procedentes / nullif(clientes_total, 0) AS upheld_per_million,
       contains(instituicao, '{REPORTED_MARKER}') AS is_group,
       {sql.trim_sql(sql.unmarked("instituicao", REPORTED_MARKER), "control")} AS nome_novo
FROM (SELECT line_id, {sql.all_typed(COMPLAINTS_LAYOUT)} FROM complaints)"""
