"""Test similarity joins against brute-force scoring of all pairs. All names are synthetic."""

import random
from itertools import product
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankweave.functions.similarity import score_batch
from bankweave.operators import clustering, signatures, similarity_join, tiled_join
from bankweave.operators.approximate_join import approximate_matches
from bankweave.operators.fuzzy import fuzzy_join, match_names
from bankweave.operators.similarity_join import (
    LARGE_NAME_COUNT_SETTING,
    NameSearch,
    best_matches,
    find_closest_pairs,
    similar_pairs,
    similarity_self_join,
)
from bankweave.plans.link_audit import fuzzy_threshold_sweep, unmatched_name_candidates
from bankweave.session import session_settings
from tests.awkward import NAMES, add_typos
from tests.brute_force.names import groups
from tests.comparing import assert_same_rows, rows_of


def generate_name_variants(seed, count=350):
    """Generate variants of 1- to 900-character names, some from small alphabets, with a typo rate of up to about 20%."""
    rng = random.Random(seed)
    base_rng = random.Random(0)
    base_names = NAMES + [
        "".join(base_rng.choices("AB C"[: 2 + size % 3], k=size))
        for size in [*range(1, 25), 70, 900]
    ]
    return {
        add_typos(rng, name, rng.randrange(2 + len(name) // 5))
        for name in rng.choices(base_names, k=count)
    } - {""}


def brute_force_pairs(probes, names, threshold):
    pairs = list(product(probes, names))
    scores = score_batch(*map(pa.array, zip(*pairs))).to_pylist()
    return [(*pair, score) for pair, score in zip(pairs, scores) if score >= threshold]


def table(spark, names):
    return spark.createDataFrame(
        pa.table({"text": pa.array([*names, *names, "", None], pa.string())})
    )


def get_plan_metric(plan, node_name, metric):
    """Sum a metric over all nodes with the given name in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_plan_metric(plan.executedPlan(), node_name, metric)
    if plan.nodeName().endswith("QueryStage"):
        return get_plan_metric(plan.plan(), node_name, metric)
    node_value = (
        plan.metrics().apply(metric).value() if plan.nodeName() == node_name else 0
    )
    return node_value + sum(
        get_plan_metric(plan.children().apply(i), node_name, metric)
        for i in range(plan.children().size())
    )


def run_unmatched_candidates(spark, data_dir, reported_names, bank_names):
    return run_query_with_plan(
        unmatched_name_candidates, spark, data_dir, reported_names, bank_names
    )


def run_query_with_plan(query, spark, data_dir, reported_names, bank_names):
    """Run the query on the given names and return its rows and executed plan."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"instituicao": pa.array(reported_names, pa.string())}),
        data_dir / "complaints.parquet",
    )
    pq.write_table(
        pa.table({"banco_ds_nome": pa.array(bank_names, pa.string())}),
        data_dir / "bank_lookup.parquet",
    )
    result_df = query(spark, str(data_dir))
    return result_df.collect(), result_df._jdf.queryExecution().executedPlan()


@pytest.mark.parametrize("threshold", [40, 75, 85, 90, 92.5, 100])
def test_similar_pairs_match_brute_force(spark, threshold):
    probes = generate_name_variants(threshold)
    names = generate_name_variants(-1)
    pairs_df = similar_pairs(table(spark, probes), table(spark, names), threshold)
    assert_same_rows(pairs_df, brute_force_pairs(probes, names, threshold))


def test_every_placement_of_the_allowed_edits_is_found(spark):
    name = "ABCDEFGHIJKL"
    variants = {name}
    for _ in range(4):
        variants |= {
            v[:i] + suffix
            for v in variants
            for i in range(len(v) + 1)
            for suffix in (v[i + 1 :], "x" + v[i:])
        }
    for probes, names in ([name], variants), (variants, [name]):
        assert_same_rows(
            similar_pairs(table(spark, probes), table(spark, names), 80),
            brute_force_pairs(probes, names, 80),
        )


def test_signature_join_finds_every_placement_of_the_allowed_edits(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CHEAP_THRESHOLD", 0)
    test_every_placement_of_the_allowed_edits_is_found(spark)


def test_low_threshold_shuffles_names_but_not_candidate_pairs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(similarity_join, "MOST_NAMES_PER_PART", 100, raising=False)
    rng = random.Random(7)
    probes, names = (
        generate_name_variants(count, count)
        | {
            f"COOPERATIVA DE CRÉDITO {''.join(rng.choices('ABCDE😀', k=12))}"
            for _ in range(60)
        }
        for count in (120, 280)
    )
    pairs_df = similar_pairs(table(spark, probes), table(spark, names), 85)
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert_same_rows(pairs_df, brute_force_pairs(probes, names, 85))
    expected_self_join = [
        pair for pair in brute_force_pairs(names, names, 85) if pair[0] < pair[1]
    ]
    assert_same_rows(similarity_self_join(table(spark, names), 85), expected_self_join)


def test_unmatched_candidates_shuffle_scales_linearly_with_name_count(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(similarity_join, "MOST_NAMES_PER_PART", 50)
    rng, shuffle_records = random.Random(8), {}
    for count in (100, 400):
        bank_names = [
            f"BANCO {''.join(rng.choices(ascii_uppercase, k=20))}" for _ in range(count)
        ]
        reported_names = [f"{bank[:-3]}???" for bank in bank_names]
        rows, plan = run_unmatched_candidates(
            spark, tmp_path / str(count), reported_names, bank_names
        )
        assert sorted((row.clean_name, row.candidate_name) for row in rows) == sorted(
            zip(reported_names, bank_names)
        )
        shuffle_records[count] = get_plan_metric(
            plan, "Exchange", "shuffleRecordsWritten"
        )
    assert 0 < shuffle_records[400] <= 4 * shuffle_records[100]


def test_candidates_are_pruned_to_top_k_inside_scoring_udf(spark, tmp_path):
    reported_names, bank_names = (
        [
            f"COOPERATIVA DE CRÉDITO DO VALE {''.join(brand)}"
            for brand in product(alphabet, repeat=5)
        ]
        for alphabet in ("123", "456")
    )
    rows, plan = run_unmatched_candidates(spark, tmp_path, reported_names, bank_names)
    assert sorted(
        (row.clean_name, row.candidate_rank, row.candidate_name) for row in rows
    ) == [
        (name, rank, bank)
        for name in reported_names
        for rank, bank in enumerate(bank_names[:3], start=1)
    ]
    udf_row_count = sum(
        get_plan_metric(plan, node, "pythonNumRowsReceived")
        for node in ("MapInArrow", "FlatMapGroupsInArrow")
    )
    assert udf_row_count == len(rows)


def test_threshold_sweep_shuffles_each_name_once_for_raw_and_clean_forms(
    spark, tmp_path
):
    bank_names = [f"BANCO {letter * 9}" for letter in ascii_uppercase]
    rows, plan = run_query_with_plan(
        fuzzy_threshold_sweep, spark, tmp_path, bank_names * 2, bank_names
    )
    assert [row[2:] for row in rows] == [(26, 52, 1)] * 32
    name_count = len(bank_names)
    score_count = len(bank_names)
    aggregate_count = 2 * len(rows)
    assert (
        0
        < get_plan_metric(plan, "Exchange", "shuffleRecordsWritten")
        <= name_count + score_count + aggregate_count
    )
    assert not any(node in plan.toString() for node in ("SortMergeJoin", "HashJoin"))


def test_threshold_sweep_counts_duplicate_blank_and_null_names(
    spark, tmp_path, any_limits
):
    reported_names = [
        "BANCO ALFA",
        "BANCO ALFA",
        "BANCO ALFA (conglomerado)",
        "BANCO ALFO",
        " ",
        "",
        None,
        None,
    ]
    rows, _ = run_query_with_plan(
        fuzzy_threshold_sweep,
        spark,
        tmp_path,
        reported_names,
        ["BANCO ALFA", "BANCO ALFA", " ", "", None],
    )
    up_to_90 = {"raw": (3, 4, 0.5), "clean": (2, 4, 0.5)}
    above_90 = {"raw": (2, 3, 0.375), "clean": (1, 3, 0.375)}
    keys = list(product(["clean", "raw"], range(85, 101)))
    assert sorted(rows) == [
        (form, threshold, *(up_to_90 if threshold <= 90 else above_90)[form])
        for form, threshold in keys
    ]
    rows, _ = run_query_with_plan(
        fuzzy_threshold_sweep, spark, tmp_path / "empty", [], ["BANCO ALFA"]
    )
    assert sorted(rows) == [(*key, 0, 0, None) for key in keys]


def test_close_neighbour_prunes_weaker_candidates_in_other_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "MOST_NAMES_PER_PART", 30)
    bank_names = [
        f"COOPERATIVA DE CRÉDITO DO VALE {''.join(brand)}"
        for brand in product("123", repeat=4)
    ]
    reported_names = [f"{bank}." for bank in bank_names[::2]] + [
        f".{bank}" for bank in bank_names[1::2]
    ]
    captured_dfs = []

    def spy_tiled_pairs(*args):
        captured_dfs.append(tiled_join.tiled_pairs(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(similarity_join, "tiled_pairs", spy_tiled_pairs)
    best_matches(table(spark, reported_names), table(spark, bank_names), 85)
    assert_same_rows(
        captured_dfs[0].drop("score"),
        [(name, name.strip(".")) for name in reported_names],
    )


@pytest.mark.parametrize("threshold", [40, 85, 87.5])
def test_neighbour_pruning_preserves_best_matches_and_tie_breaking(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity_join, "MOST_NAMES_PER_PART", 150)
    probes = (
        generate_name_variants(11)
        | {"A" * size + "B" for size in (253, 254, 255, 300)}
        | {"BANCO QZ", "banco qa", "😀 BANCO QA"}
    )
    names = (
        generate_name_variants(12)
        | {"A" * size for size in (230, 255, 256)}
        | {f"BANCO Q{suffix}" for suffix in "ABYz😀"}
        | {"banco qb"}
    )
    worst_first = sorted(
        brute_force_pairs(probes, names, threshold),
        key=lambda pair: (-pair[2], pair[1]),
        reverse=True,
    )
    expected = {pair[0]: pair for pair in worst_first}.values()
    assert_same_rows(
        best_matches(table(spark, probes), table(spark, names), threshold), expected
    )
    assert (
        len(names) > 150
        and rows_of(best_matches(table(spark, []), table(spark, names), threshold))
        == []
    )


@pytest.mark.parametrize("threshold, count", [(40, 3), (85, 1), (85, 3), (90, 2)])
def test_top_k_closest_pairs_match_brute_force(spark, monkeypatch, threshold, count):
    monkeypatch.setattr(similarity_join, "MOST_NAMES_PER_PART", 150)
    for limit_name in ("_PROBES_PER_BLOCK", "_SUMS_PER_STEP", "_PAIRS_PER_STEP"):
        monkeypatch.setattr(tiled_join, limit_name, 16)
    monkeypatch.setattr(tiled_join, "_NAMES_PER_BLOCK", 4)
    probes = (
        generate_name_variants(9)
        | {"A" * size + "B" for size in (253, 254, 255, 300)}
        | {"BANCO Q!"}
    )
    names = (
        generate_name_variants(10)
        | {"A" * size for size in (230, 255, 256)}
        | {f"BANCO Q{suffix}" for suffix in "😀\ufb01zÉ"}
    )
    pairs = brute_force_pairs(probes, names, threshold)
    expected = []
    for probe in probes:
        ranked_pairs = sorted(
            (pair for pair in pairs if pair[0] == probe),
            key=lambda pair: (-pair[2], pair[1]),
        )
        cutoff = max(
            (
                cutoff
                for cutoff in (90, 100)
                for pair in ranked_pairs
                if pair[2] >= cutoff
            ),
            default=0,
        )
        expected += [pair for pair in ranked_pairs[:count] if pair[2] >= cutoff]
    assert_same_rows(
        find_closest_pairs(table(spark, probes), table(spark, names), threshold, count),
        expected,
    )


@pytest.mark.parametrize("probes, names", [(NAMES, []), ([], NAMES), ([], [])])
def test_low_threshold_returns_no_matches_when_either_side_is_empty(
    spark, probes, names
):
    assert rows_of(best_matches(table(spark, probes), table(spark, names), 85)) == []


def test_key_salting_preserves_all_pairs(spark, monkeypatch, low_limits):
    monkeypatch.setattr(signatures, "NAMES_PER_KEY", 10)
    rng = random.Random(1)
    names = generate_name_variants(1) | {
        add_typos(rng, "BANCO POPULAR DO VALE S.A.", 2) for _ in range(200)
    }
    expected = [
        pair for pair in brute_force_pairs(names, names, 90) if pair[0] < pair[1]
    ]
    assert_same_rows(similarity_self_join(table(spark, names), 90), expected)


def test_avoids_sort_merge_join_when_one_side_is_small(spark, capsys):
    with session_settings(spark, {LARGE_NAME_COUNT_SETTING: "0"}):
        for probes, names in (NAMES, generate_name_variants(2)), (
            generate_name_variants(2),
            NAMES,
        ):
            pairs_df = similar_pairs(table(spark, probes), table(spark, names), 90)
            pairs_df.explain()
            assert "SortMergeJoin" not in capsys.readouterr().out
            assert_same_rows(pairs_df, brute_force_pairs(probes, names, 90))


def test_dense_clusters_match_brute_force(spark):
    rng = random.Random(3)
    frequent_names = [
        "BANCO POPULAR DO VALE VERDE S.A.",
        "CAIXA ECONÔMICA DA SERRA AZUL",
    ]
    names = generate_name_variants(3) | {
        add_typos(rng, name, rng.choice([1, 2, 2, 6])) for name in frequent_names * 550
    }
    assert clustering.find_cluster_hubs(
        NameSearch(table(spark, []), table(spark, names)), 90
    )
    expected = groups(names, (pair[:2] for pair in brute_force_pairs(names, names, 90)))
    clusters_df = (
        clustering.cluster_names(table(spark, names), 90)
        .groupBy("component")
        .agg({"node": "collect_list"})
    )
    assert {tuple(sorted(nodes)) for _, nodes in rows_of(clusters_df)} == {
        tuple(sorted(cluster)) for cluster in expected.values() if len(cluster) > 1
    }


def test_best_matches_uses_equi_join(spark, low_limits, capsys):
    probes_df, names_df = (
        spark.range(start, start + 9_000).selectExpr("md5(string(id))")
        for start in (0, 5_000)
    )
    best_matches(probes_df, names_df, 90).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert not any(
        node in plan for node in ("CartesianProduct", "Broadcast", "SinglePartition")
    )


def test_match_names_does_not_broadcast_large_lookup(spark, capsys):
    records_df, lookup_df = (
        spark.range(start, start + 300).selectExpr("id", "md5(string(id)) AS text")
        for start in (0, 200)
    )
    with session_settings(spark, {LARGE_NAME_COUNT_SETTING: "0"}):
        matches_df = match_names(records_df, lookup_df, "text", "text", ["id"], 90)
        assert sorted(row.match.id for row in matches_df.collect()) == list(
            range(200, 300)
        )
    matches_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(table(spark, NAMES), table(spark, NAMES), 0)


def test_fuzzy_join_returns_one_best_match_per_record(spark, any_limits):
    records_df = spark.createDataFrame(
        [("BANCO ZETA",), ("BANCO ZETA",), ("BANCO SOL",), ("",), (None,)],
        "name string",
    )
    bank_rows = [
        (3, "BANCO META"),
        (2, "BANCO BETA"),
        (1, "BANCO BETA"),
        (4, "BANCO SUL"),
        (5, ""),
        (6, None),
    ]
    lookup_df = spark.createDataFrame(bank_rows, "id int, name string")
    joined_df = fuzzy_join(records_df, lookup_df, "name", "name", ["id"], 90)
    assert (
        rows_of(joined_df) == [("BANCO ZETA", {"id": 1, "name": "BANCO BETA"}, 90)] * 2
    )
    assert (
        fuzzy_join(
            records_df, lookup_df.limit(0), "name", "name", ["id"], 90, "left"
        ).count()
        == 5
    )


def test_fuzzy_join_preserves_existing_score_and_match_columns(spark):
    records_df = spark.createDataFrame(
        [("BANCO ZETA", 7, "own")], "name string, score int, match string"
    )
    joined_df = fuzzy_join(
        records_df, table(spark, ["BANCO BETA"]), "name", "text", ["text"], 90
    )
    assert joined_df.columns == ["name", "score", "match", "match_1", "score_1"]
    assert rows_of(joined_df) == [("BANCO ZETA", 7, "own", {"text": "BANCO BETA"}, 90)]


def test_closest_pairs_are_independent_of_size_limits(spark, any_limits):
    probes = generate_name_variants(4)
    names = generate_name_variants(5)
    pairs = brute_force_pairs(probes, names, 80)
    cutoff_by_probe = {
        probe: cutoff
        for cutoff in (80, 90, 100)
        for probe, _, score in pairs
        if score >= cutoff
    }
    expected = [pair for pair in pairs if pair[2] >= cutoff_by_probe[pair[0]]]
    assert_same_rows(
        find_closest_pairs(table(spark, probes), table(spark, names), 80), expected
    )


@pytest.mark.parametrize("bank_count", [2_000, 20_000])
def test_approximate_matches_tolerate_two_typos_in_short_brand_name(spark, bank_count):
    rng, probes = random.Random(6), set()
    brands = [rng.choices(ascii_uppercase, k=9) for _ in range(bank_count)]
    banks_df = table(spark, [f"BANCO {''.join(brand)} S.A." for brand in brands])
    for brand in brands[:2_000]:
        for position in rng.sample(range(9), 2):
            brand[position] = rng.choice(ascii_uppercase)
        probes.add(f"BANCO {''.join(brand)} S.A.")
    approx_rows, exact_rows = (
        rows_of(join_fn(table(spark, probes), banks_df, 90).drop("name"))
        for join_fn in (approximate_matches, best_matches)
    )
    assert len(approx_rows) == len(exact_rows) == len(probes)
    assert len(set(approx_rows) & set(exact_rows)) >= 0.99 * len(exact_rows)
