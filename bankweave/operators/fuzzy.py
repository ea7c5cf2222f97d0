"""Fuzzy join of records to the lookup row with the most similar name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from bankweave.functions.columns import ColumnLike, column, deduplicate_column_names
from bankweave.operators.joins import MATCH, join_lookup
from bankweave.operators.ranking import first_per_key
from bankweave.operators.similarity_join import best_matches


def match_names(
    records: DataFrame,
    lookup: DataFrame,
    name_col: str,
    lookup_name_col: str,
    order_by: Sequence[ColumnLike],
    threshold: float,
) -> DataFrame:
    """Return one row per distinct matched name, with its lookup row as the ``match`` struct and its ``score``.

    The highest score is selected. Ties are broken by the smallest lookup name, then by ``order_by``.
    """
    top_matches = best_matches(
        records.select(column(name_col)),
        lookup.select(column(lookup_name_col)),
        threshold,
    )
    deduped_lookup = first_per_key(lookup, [lookup_name_col], order_by)
    lookup_rows = deduped_lookup.select(
        column(lookup_name_col).alias("name"), struct("*").alias(MATCH)
    )
    # Force a sort-merge join. The planner would otherwise broadcast the whole lookup, once per batch when streaming.
    return top_matches.join(lookup_rows.hint("merge"), "name").select(
        col("probe").alias(name_col), MATCH, "score"
    )


def fuzzy_join(
    records: DataFrame,
    lookup: DataFrame,
    name_col: str,
    lookup_name_col: str,
    order_by: Sequence[ColumnLike],
    threshold: float,
    how: str = "inner",
) -> DataFrame:
    """Add ``match`` and ``score`` to each record, with the same result as scoring it against every lookup name.

    Each distinct name is matched once. Duplicate records are preserved, and duplicate lookup names never cause fan-out.
    Unmatched records are dropped, or kept with nulls if ``how`` is ``"left"``. If ``records`` already has a ``match``
    or ``score`` column, it is preserved and the new column is suffixed with ``_1``.
    """
    added_cols = deduplicate_column_names([MATCH, "score"], records.columns)
    matches = match_names(
        records, lookup, name_col, lookup_name_col, order_by, threshold
    ).toDF(name_col, *added_cols)
    return join_lookup(records, matches, [name_col], how).select(
        *map(column, records.columns), *added_cols
    )
