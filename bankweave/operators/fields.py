"""Projections, formulas and filters. All are stateless, so they also work on streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from bankweave.functions.columns import ColumnLike, all_of, column
from bankweave.functions.text import empty_to_null


class ColumnFormula(NamedTuple):
    """A row-level Spark SQL expression with the name and data type of its output column."""

    name: str
    text: str
    data_type: str

    @classmethod
    def from_text(cls, definition: str) -> ColumnFormula:
        """Parse ``name type = expression``, such as ``regulated bigint = qtd_procedentes + qtd_outras``."""
        declaration, expression = definition.split("=", 1)
        name, data_type = declaration.split(maxsplit=1)
        return cls(name, expression.strip(), data_type.strip())


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in the given order."""
    return rows.select(*map(column, names))


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Raises ``ValueError`` for unknown columns."""
    if unknown_cols := set(new_names) - set(rows.columns):
        raise ValueError(f"no such columns: {sorted(unknown_cols)}")
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))


def prefix_measures(rows: DataFrame, period: str, measures: Sequence[str]) -> DataFrame:
    """Rename each measure column to ``<period>_<measure>``."""
    return rename_columns(
        rows, {measure: f"{period}_{measure}" for measure in measures}
    )


def derive_columns(rows: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Append computed columns or replace existing ones in place. Expressions are evaluated against the input only."""
    return rows.withColumns(dict(expressions))


def computed_once(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a predicate pushdown barrier so downstream filters and joins reuse the computed values of these columns.

    The optimizer would otherwise inline a column's full expression into each filter, which triples the scan cost for a
    cleaned name. It does not push a filter below the generator that produces its columns. The data is unchanged.
    """
    aliases = {name: f"_held_{i}" for i, name in enumerate(names)}
    generated = rows.select(
        "*", inline_outer(array(struct(*map(column, names)))).alias(*aliases.values())
    )
    return generated.select(
        *(column(aliases.get(name, name)) for name in rows.columns)
    ).toDF(*rows.columns)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place. Integer-valued floats become digit-only strings, so they still work as join keys."""
    current_types = dict(rows.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        value = column(name)
        if data_type == "string" and current_types[name] in ("double", "float"):
            int_value = value.try_cast("bigint")
            return when(int_value == value, int_value.cast("string")).otherwise(
                value.cast("string")
            )
        return value.cast(data_type)

    return derive_columns(
        rows, {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def apply_formulas(rows: DataFrame, formulas: Iterable[ColumnFormula]) -> DataFrame:
    """Evaluate formulas in order, so later ones can use earlier ones. An existing column is replaced in place."""
    for name, expression, data_type in formulas:
        rows = rows.withColumn(name, expr(expression).cast(data_type))
    return rows


def nullify_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return derive_columns(
        rows,
        {
            name: empty_to_null(name)
            for name, data_type in rows.dtypes
            if data_type == "string"
        },
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Whitespace-only keys are kept."""
    return rows.filter(all_of(column(key).isNotNull() for key in keys))


def drop_null_or_empty(rows: DataFrame, text_col: ColumnLike) -> DataFrame:
    """Drop rows where ``text_col`` is null or empty."""
    return rows.filter(column(text_col) != "")


def drop_header_records(
    rows: DataFrame, line_col: ColumnLike, header_prefix: str
) -> DataFrame:
    """Drop header lines by prefix rather than position, since messages can arrive out of order."""
    return rows.filter(~column(line_col).startswith(header_prefix))


def filter_by_score(
    rows: DataFrame, score_col: ColumnLike, threshold: float
) -> DataFrame:
    """Keep rows whose score is greater than or equal to the threshold."""
    return rows.filter(column(score_col) >= threshold)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union DataFrames by position, keeping duplicates and the first DataFrame's column names."""
    return reduce(DataFrame.union, sources)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return rows.dropDuplicates()


def find_new_rows(rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing_rows`` (null-safe), using one shuffle where ``subtract`` needs three."""
    combined = rows.withColumn("_seen", lit(False)).unionByName(
        existing_rows.withColumn("_seen", lit(True))
    )
    grouped = combined.groupBy(*map(column, rows.columns)).agg(
        F.max("_seen").alias("_seen")
    )
    return grouped.filter(~col("_seen")).drop("_seen")


def count_records(rows: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count as ``records``, either in total or per ``group_by`` group, such as per file."""
    return rows.groupBy(*map(column, group_by)).agg(count("*").alias("records"))


def first_rejection_reason(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if there is none."""
    return coalesce(*(when(failed, reason) for reason, failed in checks.items()))


def split_rejects(
    rows: DataFrame, checks: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames. Rejected rows include the first failed check as ``reason``."""
    validated = rows.withColumn("reason", first_rejection_reason(checks))
    is_rejected = col("reason").isNotNull()
    return validated.filter(~is_rejected).drop("reason"), validated.filter(is_rejected)
