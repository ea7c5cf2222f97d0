"""Temporal operators: validity intervals, as-of joins and resolution of overlapping versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from bankweave.functions.columns import column
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import last_per_key, top_n_per_key
from bankweave.operators.running import (
    running_min,
    with_running_aggregates,
    with_previous_value,
    with_row_number,
)
from bankweave.workspace import materialize, store

# Sentinel values, in microseconds, that sort before and after every timestamp.
BEGINNING, END = -(1 << 62), 1 << 62

MAX_COLLECTED_INTERVALS = 32


def with_valid_to(
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    valid_to_col: str,
) -> DataFrame:
    """Add the time at which each version is superseded by its key's next one. A null time means "valid from the start".

    Versions with the same key and time are deduplicated to the last by ``tie_break_col``, the only one ever active.
    """
    deduplicated = last_per_key(versions, [*keys, time_col], [tie_break_col])
    latest_first = -coalesce(unix_micros(column(time_col)), lit(BEGINNING))
    with_sort_key = materialize(deduplicated.withColumn("_backwards", latest_first))
    return with_running_aggregates(
        with_sort_key,
        keys,
        ["_backwards"],
        {valid_to_col: running_min(column(time_col))},
    ).drop("_backwards")


def join_min_active_value(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time: Column,
    row_id: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add as ``output_col`` the minimum value of the ``intervals(key, since, until, value)`` active at each row's time.

    Rows with no active interval are dropped. Each key's lowest-valued intervals are joined to its rows as a bounded
    array, which resolves nearly all rows. The rest fall back to an as-of join against their key's full timeline.
    """
    intervals = intervals.toDF(key, "since", "until", "value")
    sorted_intervals = sort_array(collect_list(struct("value", "since", "until")))
    is_full = F.size("_spans") == MAX_COLLECTED_INTERVALS
    top_intervals = top_n_per_key(
        intervals, [key], ["value", "since"], MAX_COLLECTED_INTERVALS, "_rank"
    )
    interval_lists = store(
        top_intervals.groupBy(key).agg(sorted_intervals.alias("_spans")),
        full=count_if(is_full),
    )

    active_intervals = F.filter(
        "_spans",
        lambda interval: (interval["since"] <= time) & (time < interval["until"]),
    )
    joined = join_lookup(df, interval_lists, [key]).withColumn(
        output_col, get(active_intervals, 0)["value"]
    )
    result = joined.select(*map(column, df.columns), output_col)
    if interval_lists.measures["full"]:
        unresolved = materialize(
            joined.filter(is_full & column(output_col).isNull()).select(
                *map(column, df.columns)
            )
        )
        timeline = build_min_value_timeline(
            join_lookup(
                intervals, unresolved.select(key).distinct(), [key], "left_semi"
            )
        )
        result = result.union(
            as_of_join(unresolved, materialize(timeline), key, time, row_id, output_col)
        )
    return result.filter(column(output_col).isNotNull())


def build_min_value_timeline(intervals: DataFrame) -> DataFrame:
    """Compute each key's minimum active value at every boundary of its ``(key, since, until, value)`` intervals.

    Returns ``(key, since, value)``, with a null value while no interval is active; ``until`` is exclusive. Joining
    every interval to every boundary it covers would be quadratic for a hot key. Instead, as in a segment tree, the
    boundaries are numbered, each interval is split into aligned blocks of 2^n boundaries, and each boundary looks up
    only the one block of each size that contains it.
    """
    intervals = materialize(intervals.toDF("key", "since", "until", "value"))
    boundaries = materialize(
        intervals.select(
            "key", explode(array("since", "until")).alias("since")
        ).distinct()
    )
    numbered_boundaries = store(
        with_row_number(boundaries, ["key"], ["since"], "number")
    )

    with_start = join_lookup(intervals, numbered_boundaries, ["key", "since"])
    with_start = with_start.select(
        "key", col("until").alias("since"), col("number").alias("first"), "value"
    )
    with_end = join_lookup(with_start, numbered_boundaries, ["key", "since"])
    with_levels = with_end.withColumn(
        "level", _explode_levels(col("number") - col("first"))
    )

    # At each level, the interval fully covers blocks low to high - 1. Sibling pairs are covered by the next level.
    low = expr("-shiftright(-first, level)")
    high = expr("shiftright(number, level)")
    unpaired = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    blocks = (
        with_levels.filter(low < high)
        .select("key", "level", explode(unpaired).alias("block"), "value")
        .groupBy("key", "level", "block")
        .agg(F.min("value").alias("value"))
    )
    return (
        numbered_boundaries.table.withColumn("level", _explode_levels(col("number")))
        .withColumn("block", high)
        .join(blocks, ["key", "level", "block"], "left")
        .groupBy("key", "since")
        .agg(F.min("value").alias("value"))
    )


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    key: str,
    time: Column,
    row_id: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add as ``output_col`` the value of the latest ``timeline(key, since, value)`` entry at or before each row's time.

    Rows and entries are unioned, sorted per key and forward-filled, so no row is ever paired with more than one entry.
    """
    entries = timeline.toDF(key, "_time", "value").select(
        key, "_time", struct("value").alias("_entry")
    )
    # Entries have a null row id, so they sort before rows with the same time.
    merged = df.withColumn("_time", time).unionByName(entries, allowMissingColumns=True)
    filled = with_previous_value(
        merged, [key], ["_time", *row_id], col("_entry"), "_latest"
    )
    return filled.filter(col("_entry").isNull()).select(
        *map(column, df.columns), col("_latest.value").alias(output_col)
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row for each n where 2^n is at most ``size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))
