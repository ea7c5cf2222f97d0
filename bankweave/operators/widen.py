"""Pivoting reporting periods from long to wide format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from bankweave.functions.columns import column
from bankweave.operators.joins import join_lookup
from bankweave.workspace import materialize, store

# A key that produces at most this many output rows is expanded within a single task.
MOST_COMBINATIONS_PER_TASK = 10_000


def pivot_periods(
    df: DataFrame,
    key: str,
    period_col: str,
    periods: Mapping[str, str],
    measures: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    duplicates: Literal["multiply", "error"] = "multiply",
) -> DataFrame:
    """Inner-join all periods on ``key``, returning one row per combination of one row from each period.

    ``periods`` maps each selected value of ``period_col`` to the column prefix for its measures. ``passthrough_cols``
    come from the first period. Duplicate keys within a period multiply the output rows, or raise ``ValueError`` if
    ``duplicates="error"``.
    """
    if duplicates not in ("multiply", "error"):
        raise ValueError(
            f"duplicates must be 'multiply' or 'error', not {duplicates!r}"
        )
    struct_cols = [f"_period_{i}" for i in range(len(periods))]
    tagged = df.filter(
        column(period_col).isin(list(periods)) & column(key).isNotNull()
    ).select(
        column(key).alias("_key"),
        (array_position(lit(list(periods)), column(period_col)) - 1).alias("_period"),
        struct(*map(column, [*passthrough_cols, *measures])).alias("_row"),
    )

    period_counts = [
        count_if(col("_period") == i).cast("double") for i in range(len(periods))
    ]
    key_stats = store(
        tagged.groupBy("_key").agg(
            reduce(mul, period_counts).alias("_combinations"),
            array_max(array(*period_counts)).alias("_most"),
        ),
        repeated=count_if(col("_most") > 1),
        crowded=count_if(col("_combinations") > MOST_COMBINATIONS_PER_TASK),
    )
    if duplicates == "error" and key_stats.measures["repeated"]:
        raise ValueError(
            f"{key_stats.measures['repeated']} values of {key} repeat within a period"
        )

    complete_df = join_lookup(tagged, key_stats, ["_key"]).filter(
        col("_combinations") > 0
    )
    is_hot_key = col("_combinations") > MOST_COMBINATIONS_PER_TASK
    wide_df = _pivot_by_grouping(complete_df.filter(~is_hot_key), struct_cols)
    if key_stats.measures["crowded"]:
        wide_df = wide_df.unionByName(
            _pivot_by_joins(materialize(complete_df.filter(is_hot_key)), struct_cols)
        )
    return wide_df.select(
        col("_key").alias(key),
        *(col(struct_cols[0])[name].alias(name) for name in passthrough_cols),
        *(
            col(struct_col)[name].alias(f"{prefix}_{name}")
            for struct_col, prefix in zip(struct_cols, periods.values())
            for name in measures
        ),
    )


def _pivot_by_grouping(df: DataFrame, struct_cols: Sequence[str]) -> DataFrame:
    """Pivot all periods in a single shuffle. Each collected list is bounded by its key's checked combination count."""
    aggregates = (
        collect_list(when(col("_period") == i, col("_row"))).alias(name)
        for i, name in enumerate(struct_cols)
    )
    wide_df = df.groupBy("_key").agg(*aggregates)
    for name in struct_cols:
        wide_df = wide_df.withColumn(name, explode(name))
    return wide_df


def _pivot_by_joins(df: DataFrame, struct_cols: Sequence[str]) -> DataFrame:
    """Pivot with one join per period, repartitioning before each to spread the growing product over the cluster."""
    wide_df, *remaining_dfs = (
        df.filter(col("_period") == i).select("_key", col("_row").alias(name))
        for i, name in enumerate(struct_cols)
    )
    for period_df in remaining_dfs:
        wide_df = join_lookup(
            wide_df.repartition(df.sparkSession.sparkContext.defaultParallelism),
            period_df,
            ["_key"],
        )
    return wide_df
