"""Running window aggregates that stay parallel under key skew.

A regular window sorts all rows of a key in a single task. Here, hot-key rows are first range-partitioned into
contiguous slices. Each slice is windowed independently, then combined with the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from bankweave.functions.columns import column
from bankweave.operators.ranking import build_window
from bankweave.operators.skew import find_hot_keys, key_hash, get_max_key_splits
from bankweave.workspace import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. Both ``aggregate`` and ``combine`` ignore nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add each aggregate over the preceding rows of the same key, or null for the key's first row.

    Null keys are treated as equal. ``rows`` is scanned more than once, so materialize it first if it is expensive.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return _aggregate_preceding_rows(rows, keys, order, aggs)

    is_hot = key_hash(keys).isin(list(hot_keys))
    slice_count = min(sum(hot_keys.values()), get_max_key_splits(rows.sparkSession))
    repartitioned = rows.filter(is_hot).repartitionByRange(
        slice_count, *map(column, [*keys, *order])
    )
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both downstream reads.
    slice_id = struct(
        struct(*map(column, keys)).alias("key"), spark_partition_id().alias("number")
    )
    sliced = materialize(repartitioned.withColumn(_SLICE_COLUMN, slice_id))

    slice_window = _preceding_rows_window(
        Window.partitionBy(f"{_SLICE_COLUMN}.key").orderBy(f"{_SLICE_COLUMN}.number")
    )
    slice_totals = sliced.groupBy(_SLICE_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    prefix_exprs = (
        agg.aggregate(column(name)).over(slice_window).alias(name)
        for name, agg in aggs.items()
    )
    # Safe to broadcast: there is one row per hot key plus one per slice boundary, and both counts are bounded.
    prefix_totals = broadcast(
        slice_totals.select(_SLICE_COLUMN, struct(*prefix_exprs).alias(_CARRY_COLUMN))
    )

    hot_rows = (
        _aggregate_preceding_rows(sliced, [_SLICE_COLUMN], order, aggs)
        .join(prefix_totals, _SLICE_COLUMN)
        .withColumns(
            {
                name: agg.combine(col(_CARRY_COLUMN)[name], column(name))
                for name, agg in aggs.items()
            }
        )
        .drop(_SLICE_COLUMN, _CARRY_COLUMN)
    )
    return _aggregate_preceding_rows(
        rows.filter(~is_hot), keys, order, aggs
    ).unionByName(hot_rows)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    with_counts = with_running_aggregates(
        rows, keys, order, {output_col: running_sum(lit(1))}
    )
    return with_counts.withColumn(output_col, coalesce(column(output_col), lit(0)) + 1)


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the same key. ``order`` must have no ties."""
    last_non_null = running_max(
        when(value.isNotNull(), struct(*map(column, order), value.alias("_value")))
    )
    return with_running_aggregates(
        rows, keys, order, {output_col: last_non_null}
    ).withColumn(output_col, column(output_col)["_value"])


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(build_window(keys, order))
    return rows.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )
