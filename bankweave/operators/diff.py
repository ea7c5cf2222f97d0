"""Row-level diff between two extracts of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, first, lit, struct, when

from bankweave.functions.columns import all_of, column
from bankweave.operators.running import with_row_number

BASE = "base"
COMPARE = "compare"


def pair_rows(
    base: DataFrame, compare: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Pair rows into nullable ``base`` and ``compare`` structs. Every input row appears exactly once.

    Keys are compared null-safely. Within a key, the nth row of one side by ``order`` pairs with the nth of the other.
    """
    combined = base.withColumn("_side", lit(BASE)).unionByName(
        compare.withColumn("_side", lit(COMPARE))
    )
    row_struct = struct(*map(column, base.columns))
    side_aggs = (
        first(when(col("_side") == side, row_struct), ignorenulls=True).alias(side)
        for side in (BASE, COMPARE)
    )
    numbered = with_row_number(combined, [*keys, "_side"], order, "_number")
    return (
        numbered.groupBy(*map(column, keys), "_number")
        .agg(*side_aggs)
        .select(BASE, COMPARE)
    )


def change_flag(in_base: Column, in_compare: Column, is_equal: Column) -> Column:
    return (
        when(~in_base, "new")
        .when(~in_compare, "deleted")
        .when(is_equal, "identical")
        .otherwise("changed")
    )


def diff_rows(
    base: DataFrame,
    compare: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    row_id: str,
    flag_col: str = "flagfield",
) -> DataFrame:
    """Merge two extracts and flag each row as ``identical``, ``changed``, ``new`` or ``deleted``.

    Only ``value_cols`` are checked for changes. All output values, including nulls, come from ``compare``, or from
    ``base`` for deleted rows. ``base_<row_id>`` and ``compare_<row_id>`` identify the paired rows.
    """
    base_row = col(BASE)
    compare_row = col(COMPARE)
    output_row = coalesce(compare_row, base_row)
    is_equal = all_of(
        base_row[name].eqNullSafe(compare_row[name]) for name in value_cols
    )
    return pair_rows(base, compare, keys, [row_id]).select(
        base_row[row_id].alias(f"{BASE}_{row_id}"),
        compare_row[row_id].alias(f"{COMPARE}_{row_id}"),
        *(output_row[name].alias(name) for name in base.columns if name != row_id),
        change_flag(base_row.isNotNull(), compare_row.isNotNull(), is_equal).alias(
            flag_col
        ),
    )
