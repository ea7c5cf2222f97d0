"""Tests for the relational, window and graph operators. Most cover both the small-data and large-data code paths."""

import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from bankweave.operators import fields, graph, joins, widen
from bankweave.operators.diff import diff_rows
from bankweave.operators.running import running_sum, with_running_aggregates
from bankweave.operators.skew import find_hot_keys
from bankweave.operators.temporal import MAX_COLLECTED_INTERVALS, join_min_active_value
from bankweave.session import session_settings
from tests.brute_force.names import match_greedily, groups
from tests.comparing import assert_same_rows, rows_of


def test_column_names_with_special_characters_are_resolved_literally(spark):
    df = spark.createDataFrame([(1, 60701190.0)], "a int, b double").toDF(
        "x.y", "CNPJ `IF`"
    )
    swapped_df = fields.rename_columns(df, {"x.y": "CNPJ `IF`", "CNPJ `IF`": "x.y"})
    assert rows_of(
        fields.select_columns(
            fields.cast_columns(swapped_df, {"x.y": "string"}), ["x.y"]
        )
    ) == [("60701190",)]
    with pytest.raises(ValueError, match="no such columns"):
        fields.rename_columns(df, {"z": "w"})


def test_formulas_add_columns_or_replace_them_in_place(spark):
    formulas = map(
        fields.ColumnFormula.from_text, ["a string = a + 1", "same boolean = a = '2'"]
    )
    result_df = fields.apply_formulas(
        spark.createDataFrame([(1, 5)], "a int, b int"), formulas
    )
    assert (result_df.columns, rows_of(result_df)) == (
        ["a", "b", "same"],
        [("2", 5, True)],
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_join_returns_all_matches_for_hot_keys_on_either_side(
    spark, any_limits, null_safe
):
    left = list(enumerate(["left"] * 9 + ["both"] * 7 + ["right", "101", None]))
    right = list(enumerate(["right"] * 9 + ["both"] * 6 + ["left", "00000101", None]))
    input_dfs = (
        spark.createDataFrame(rows, "id int, key string") for rows in (left, right)
    )
    joined_df = joins.join_on(*input_dfs, ["key"], ["key"], null_safe)
    assert joined_df.columns == ["id", "key", "id_1", "key_1"]
    assert_same_rows(
        joined_df,
        [
            a + b
            for a, b in product(left, right)
            if a[1] == b[1] and (a[1] or null_safe)
        ],
    )


@pytest.mark.parametrize(
    ("partitions", "values"), [(16, []), (1, ["id"])], ids=["copies", "one partition"]
)
def test_hot_key_is_distributed_across_partitions(
    spark, low_limits, partitions, values
):
    df = spark.range(4_000, numPartitions=partitions).select(
        greatest("id", lit(3_000)).alias("key"), *values
    )
    assert len(find_hot_keys(df, ["key"])) == 1
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = joins.join_lookup(df, spark.range(4_000).toDF("key"), ["key"])
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_500


def test_large_compressible_lookup_is_not_broadcast(spark, capsys):
    lookup_df = spark.range(3_000).withColumn(
        "notes", array(struct(repeat(lit("x"), 20_000).alias("text")))
    )
    joins.join_lookup(spark.range(5), lookup_df, ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_enrichment_by_name_and_by_position(spark):
    records_df = spark.createDataFrame([(1, 2)], "a int, b int")
    lookup_df = spark.createDataFrame(
        [(None, 3, 1), (9, 4, 1)], "b int, c int, key int"
    )
    matched_df = joins.lookup_first(records_df, lookup_df, "a", "key", ["c"])
    assert joins.merge_match_columns(matched_df).first().asDict() == {
        "a": 1,
        "b": None,
        "c": 3,
        "key": 1,
    }
    assert joins.append_match_columns(matched_df, 2).first().asDict() == {
        "a": 1,
        "b": 2,
        "b_1": None,
        "c": 3,
    }
    with pytest.raises(ValueError, match="3 columns"):
        joins.append_match_columns(matched_df, 4)


def test_diff_returns_full_rows_and_compares_only_selected_columns(spark):
    schema = "id int, key string, count int, rating double"
    old_rows = [
        (1, "a", 10, 4.0),
        (2, "b", 20, 3.5),
        (3, None, None, 3.0),
        (4, "a", 30, 3.0),
    ]
    new_rows = [
        (5, "a", 10, 4.4),
        (6, "b", 25, None),
        (7, None, None, 3.0),
        (8, "s", 5, 2.0),
    ]
    base_df = spark.createDataFrame(old_rows, schema)
    compare_df = spark.createDataFrame(new_rows, schema)
    assert_same_rows(
        diff_rows(base_df, compare_df, ["key"], ["count"], "id"),
        [
            (1, 5, "a", 10, 4.4, "identical"),
            (2, 6, "b", 25, None, "changed"),
            (3, 7, None, None, 3.0, "identical"),
            (4, None, "a", 30, 3.0, "deleted"),
            (None, 8, "s", 5, 2.0, "new"),
        ],
    )


@pytest.mark.parametrize("most_combinations", [2, 10_000])
def test_pivot_cross_joins_duplicates_and_drops_incomplete_keys(
    spark, monkeypatch, most_combinations
):
    monkeypatch.setattr(widen, "MOST_COMBINATIONS_PER_TASK", most_combinations)
    rows = [
        ("twice", "p", 1),
        ("twice", "p", 2),
        ("twice", "q", 3),
        ("twice", "q", 4),
        ("gap", "p", 5),
    ]
    df = spark.createDataFrame(
        [*rows, ("blank", "p", None), ("blank", "q", None)],
        "key string, at string, n int",
    )
    args = df, "key", "at", {"p": "p", "q": "q"}, ["n"]
    assert_same_rows(
        widen.pivot_periods(*args),
        [*product(["twice"], [1, 2], [3, 4]), ("blank", None, None)],
    )
    with pytest.raises(ValueError, match="repeat within a period"):
        widen.pivot_periods(*args, duplicates="error")


def test_running_sum_carries_across_hot_key_partitions(spark, any_limits):
    values_by_key = {None: range(300), "warm": range(9), "cold": range(2)}
    df = spark.createDataFrame(
        [(key, n) for key, values in values_by_key.items() for n in values],
        "key string, n int",
    )
    expected = [
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in zip(values, [None, *accumulate(values)])
    ]
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["n"], {"before": running_sum(col("n"))}),
        expected,
    )


def test_min_active_value_is_found_beyond_collected_interval_limit(spark, any_limits):
    rng = random.Random(0)
    starts = [rng.randrange(200) for _ in range(4 * MAX_COLLECTED_INTERVALS)]
    intervals = [
        ("busy", start, start + rng.randint(1, 9), n) for n, start in enumerate(starts)
    ] + [("calm", 5, 8, 1)]
    events = list(product(["busy", "calm", "unknown"], range(-2, 215)))
    active_values = {
        (key, t): [v for k, start, end, v in intervals if k == key and start <= t < end]
        for key, t in events
    }
    events_df = spark.createDataFrame(events, "key string, t bigint")
    intervals_df = spark.createDataFrame(
        intervals, "key string, since bigint, until bigint, value int"
    )
    expected = [
        (*event, min(values)) for event, values in active_values.items() if values
    ]
    assert_same_rows(
        join_min_active_value(events_df, intervals_df, "key", col("t"), ["t"], "best"),
        expected,
    )


def random_edges(node_count, edge_count):
    """Return the edges of one large random graph plus several short, disjoint paths."""
    rng = random.Random(0)
    edges = {
        (f"n{rng.randrange(node_count)}", f"n{rng.randrange(node_count)}")
        for _ in range(edge_count)
    }
    return sorted(edges) + [
        (f"c{path_id}-{n}", f"c{path_id}-{n + 1}")
        for path_id in range(6)
        for n in range(20)
    ]


def test_connected_components_handles_long_paths(spark, any_limits):
    edges = random_edges(150, 120) + [(f"long{n}", f"long{n + 1}") for n in range(300)]
    actual = rows_of(
        graph.connected_components(spark.createDataFrame(edges, "a string, b string"))
    )
    expected = groups({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert {
        node: {
            other for other, other_component in actual if other_component == component
        }
        for node, component in actual
    } == expected


def test_labels_propagate_along_shortest_paths(spark, any_limits):
    edges = random_edges(40, 150)
    seeds = {"n0": "b", "n1": "a", "c0-0": "c", "c1-7": "d", "alone": "e"}
    expected, frontier = [], seeds
    while frontier:
        hops = expected[-1][1] + 1 if expected else 0
        expected += [(node, hops, label) for node, label in frontier.items()]
        candidates = [
            (frontier[src], dst)
            for src, dst in edges
            if src in frontier and all(dst != row[0] for row in expected)
        ]
        frontier = {
            node: min(label for label, other in candidates if other == node)
            for _, node in candidates
        }
    input_dfs = (
        spark.createDataFrame(pairs, "a string, b string")
        for pairs in (list(seeds.items()), edges)
    )
    assert_same_rows(graph.propagate_labels(*input_dfs), expected)


def test_greedy_matching_equals_sequential_reference(spark, any_limits):
    pairs = [(*edge, float(n % 3)) for n, edge in enumerate(random_edges(25, 90))]
    assert_same_rows(
        graph.greedy_matching(
            spark.createDataFrame(pairs, "a string, b string, s double")
        ),
        match_greedily(pairs),
    )
