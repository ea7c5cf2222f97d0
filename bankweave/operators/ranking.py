"""Top-N rows per key. Each task applies the limit before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import row_number

from bankweave.functions.columns import ColumnLike, column
from bankweave.operators.skew import key_hash

_RANK_COLUMN = "_rank"


def build_window(keys: Sequence[str], order: Sequence[ColumnLike]) -> WindowSpec:
    """Build a window partitioned by ``keys`` and ordered by ``order``.

    The key hash comes first because sorting is only fast when the first eight bytes differ, and names share prefixes.
    """
    return Window.partitionBy(key_hash(keys), *map(column, keys)).orderBy(
        *map(column, order)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark plans the filter on the row number as a ``WindowGroupLimit`` on both sides of the shuffle.
    """
    return rows.withColumn(
        rank_col, row_number().over(build_window(keys, order))
    ).filter(column(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key. Null is treated as a regular key value."""
    return top_n_per_key(rows, keys, order, 1, _RANK_COLUMN).drop(_RANK_COLUMN)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key. Nulls in the ``order`` columns sort before all other values."""
    return first_per_key(rows, keys, [column(name).desc_nulls_last() for name in order])


def best_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tie_breakers: Sequence[ColumnLike],
) -> DataFrame:
    """Return the highest-scoring row for each key, taking the first by ``tie_breakers`` on ties."""
    return first_per_key(
        rows, keys, [column(score_col).desc_nulls_last(), *tie_breakers]
    )
