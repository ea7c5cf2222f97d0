"""Tests for the ML models: well-formed output on every dataset, and holdout accuracy on the large one."""

from collections import Counter, defaultdict
from math import isfinite, log1p
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, least, lit

from bankweave import sql_terms as sql
from bankweave.domain import EMPLOYERS_LAYOUT, RATING_COLUMNS, REGISTRY_MARKER, SEGMENTS
from bankweave.learning import (
    forecast,
    name_matcher,
    rating_effects,
    record_linkage,
    rewrites,
    segments,
    workplaces,
)
from bankweave.learning.least_squares import fit_least_squares
from tests.brute_force import names
from tests.comparing import assert_same_rows, rows_of

MEAN_RATINGS_SQL = f"""[{sql.format_each("avg({0})", RATING_COLUMNS)}] AS ratings
    FROM (SELECT {sql.all_typed(EMPLOYERS_LAYOUT)} FROM {sql.ALL_RATINGS}) WHERE {" + ".join(RATING_COLUMNS)} IS NOT NULL"""


def assign_split(is_labelled, row_id):
    return "unlabelled" if not is_labelled else "train" if row_id % 5 else "test"


def check_regression(result, tables):
    banks = rows_of(
        tables.sql(
            f"""SELECT ratings, ln(1 + rate) FROM ({rating_effects.COMPLAINT_RATES_SQL})
        JOIN (SELECT {sql.clean_registry_name()} AS clean_name, {MEAN_RATINGS_SQL} GROUP BY 1) USING (clean_name)"""
        )
    )
    design = np.array([[1, *x] for x, _ in banks]).reshape(-1, 8)
    target = np.array([y for _, y in banks])
    coefficients, residual, rank, _ = np.linalg.lstsq(design, target)
    assert [(row["term"], row["bank_count"]) for row in result] == [
        (t, len(banks)) for t in ["intercept", *RATING_COLUMNS]
    ]
    assert [row["coefficient"] for row in result] == (
        pytest.approx(coefficients) if rank == 8 else [None] * 8
    )
    r_squared = (
        pytest.approx(1 - residual.sum() / len(banks) / target.var())
        if rank == 8
        else None
    )
    assert result[0]["r_squared"] == r_squared


def check_clusters(result, tables):
    employer_stats = tables.sql(
        f"SELECT employer_name, count(*), {MEAN_RATINGS_SQL} AND employer_name IS NOT NULL GROUP BY 1"
    )
    employers = {name: (count, point) for name, count, point in rows_of(employer_stats)}
    assert {row["employer_name"]: row["line_count"] for row in result} == {
        name: stats[0] for name, stats in employers.items()
    }
    points = np.array([employers[row["employer_name"]][1] for row in result])
    clusters = np.array([row["cluster_id"] for row in result])
    assert set(clusters) == set(range(min(4, len(np.unique(points, axis=0)))))
    if result:
        distances = np.stack(
            [
                ((points - points[clusters == n].mean(0)) ** 2).sum(1)
                for n in set(clusters)
            ]
        )
        assigned_distances = np.choose(clusters, distances)
        assert [row["squared_distance"] for row in result] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert (assigned_distances <= distances.min(0) + 1e-9).sum() >= len(
            result
        ) * 99 // 100
    if len(result) >= 500:
        assert assigned_distances.sum() <= 0.45 * points.var(0).sum() * len(points)


def check_matcher(result, tables):
    pairs = {pair["pair_id"]: pair for pair in tables["name_reviews"]}
    accuracy_gains = []
    assert sorted(row["pair_id"] for row in result) == sorted(pairs)
    for row in result:
        _, reported_name, registry_name, label = pairs[row["pair_id"]].values()
        clean_names = names.clean(reported_name), names.clean(
            registry_name, REGISTRY_MARKER
        )
        assert row["data_split"] == assign_split(label in (0, 1), row["pair_id"])
        assert 0 <= row["probability"] <= all(clean_names) and row["predicted"] == (
            row["probability"] >= 0.5
        )
        if row["data_split"] == "test":
            accuracy_gains.append(
                (row["predicted"] == label)
                - (bool(names.passing_score(*clean_names)) == label)
            )
    assert len(accuracy_gains) < 1_000 or mean(accuracy_gains) >= 0.03


def check_segments(result, tables):
    records = sorted(tables["banks"], key=lambda record: -record["line_id"])
    banks = {
        name: record
        for record in records
        if (name := names.clean(record["nome"], REGISTRY_MARKER))
    }
    assert sorted(row["bank_name"] for row in result) == sorted(banks)
    train_counts = Counter(
        row["known_segment"] for row in result if row["data_split"] == "train"
    )
    for row in result:
        record = banks[row["bank_name"]]
        assert row["known_segment"] == (
            record["segmento"] if record["segmento"] in SEGMENTS else None
        )
        assert row["data_split"] == assign_split(
            row["known_segment"], record["line_id"]
        )
        assert row["predicted_segment"] in (SEGMENTS if train_counts else [None])
    test_pairs = [
        (row["known_segment"], row["predicted_segment"])
        for row in result
        if row["data_split"] == "test"
    ]
    if len(test_pairs) >= 100:
        majority_class = max(train_counts, key=train_counts.get)
        assert (
            mean(
                (actual == predicted) - (actual == majority_class)
                for actual, predicted in test_pairs
            )
            >= 0.15
        )


def check_forecast(result, tables):
    histories, actuals = defaultdict(list), {}
    totals_sql = f"""SELECT clean_name, year_quarter, qtd_total FROM {sql.LATEST_COMPLAINTS}
        WHERE qtd_total IS NOT NULL ORDER BY 2"""
    for name, quarter, total in rows_of(tables.sql(totals_sql)):
        if quarter < "2022_4":
            histories[name].append(total)
        elif quarter == "2022_4":
            actuals[name] = total
    expected = [
        (name, len(history), history[-1], actuals.get(name))
        for name, history in histories.items()
        if len(history) >= 3
    ]
    assert sorted(tuple(row.values())[:4] for row in result) == sorted(expected)
    assert all(
        isfinite(row["forecast_total"]) and row["forecast_total"] >= 0 for row in result
    )
    rows_with_actuals = [row for row in result if row["actual_total"] is not None]

    def mean_abs_log_error(column):
        return mean(
            abs(log1p(row[column]) - log1p(row["actual_total"]))
            for row in rows_with_actuals
        )

    assert len(rows_with_actuals) < 500 or mean_abs_log_error(
        "forecast_total"
    ) <= 0.95 * mean_abs_log_error("last_total")


def check_record_linkage(result, tables):
    def build_match_keys(table, name_col, marker, cnpj_col):
        return {
            record["line_id"]: (
                names.fold(names.clean(record[name_col], marker)),
                names.typed(record[cnpj_col]),
            )
            for record in table
        }

    complaint_keys = build_match_keys(
        tables["complaints"], "instituicao", names.REPORTED_MARKER, "cnpj_if"
    )
    bank_keys = build_match_keys(tables["banks"], "nome", REGISTRY_MARKER, "cnpj")
    complete_keys = {
        key
        for key in bank_keys.values()
        if key[0] not in ("", "NAO INFORMADA") and key[1] is not None
    }
    assert sorted(row["line_id"] for row in result) == sorted(complaint_keys)
    for row in result:
        complaint_key = complaint_keys[row["line_id"]]
        bank_key = bank_keys.get(row["bank_line_id"])
        assert row["linked"] == (row["match_probability"] >= 0.5)
        if bank_key:
            assert (row["number_agreement"] == "equal") == (
                complaint_key[1] is not None and complaint_key[1] == bank_key[1]
            )
            assert row["number_agreement"] == "equal" or names.passing_score(
                complaint_key[0], bank_key[0]
            )
        if complaint_key in complete_keys and len(bank_keys) >= 500:
            assert row["linked"] and bank_key[1] == complaint_key[1]


def flag_cnpj_mismatches(result, tables, rule):
    """Return one flag per link made by ``rule``, true if no reported CNPJ matches the bank's.

    Links missing a CNPJ on either side are skipped.
    """
    bank_cnpjs = {
        bank["banco_id"]: bank["banco_nr_cnpj"] for bank in tables["bank_lookup"]
    }
    reported_cnpjs = {}
    for record in tables["complaints"]:
        if (cnpj := names.typed(record["cnpj_if"])) is not None:
            reported_cnpjs.setdefault(names.clean(record["instituicao"]), set()).add(
                cnpj
            )
    links = [
        (bank_cnpjs[row["banco_id"]], reported_cnpjs.get(row["clean_name"]))
        for row in result
        if row["link_rule"] == rule
    ]
    return [cnpj not in cnpjs for cnpj, cnpjs in links if cnpj is not None and cnpjs]


def check_rewrites(result, tables):
    assert {
        row["clean_name"]: row["line_count"] for row in result
    } == names.count_reported_names(tables)
    assert all(
        (row["link_rule"] != "none")
        == (row["banco_id"] is not None and row["score"] >= 90)
        for row in result
    )
    rule_counts = Counter(row["link_rule"] for row in result)
    lookup = tables["bank_lookup"]
    if len(lookup) >= 1_000:
        assert rule_counts["rewritten"] >= 0.05 * rule_counts["none"]
        mismatch_flags = flag_cnpj_mismatches(result, tables, "rewritten")
        assert mismatch_flags and sum(mismatch_flags) <= 0.125 * len(mismatch_flags)
        return
    for row in result:
        bank, _ = names.find_best_match(row["clean_name"], lookup)
        assert (row["banco_id"] if row["link_rule"] == "direct" else None) == (
            bank and bank["banco_id"]
        )


CHECKS = {
    rating_effects.complaint_rate_regression: check_regression,
    workplaces.employer_rating_clusters: check_clusters,
    name_matcher.learned_name_matcher: check_matcher,
    segments.segment_imputation: check_segments,
    forecast.complaints_forecast: check_forecast,
    record_linkage.unsupervised_record_linkage: check_record_linkage,
    rewrites.learned_name_rewrites: check_rewrites,
}
parametrize_models = pytest.mark.parametrize(
    "query", CHECKS, ids=lambda query: query.__name__
)


@parametrize_models
def test_model_output_is_well_formed(query, dataset):
    CHECKS[query](dataset.run(query).to_pylist(), dataset)


@parametrize_models
def test_model_outperforms_baseline(query, large_tables):
    CHECKS[query](large_tables.run(query).to_pylist(), large_tables)


def test_holdout_labels_do_not_leak_into_saved_matcher(odd_tables, tmp_path):
    reviews_df = odd_tables.read("name_reviews")
    model_path = str(tmp_path / "model")
    name_matcher.train_matcher(
        reviews_df.withColumn("same_bank", expr("if(pair_id % 5 = 0, 1, same_bank)")),
        model_path,
    )
    scores_df = name_matcher.score_pairs(reviews_df, model_path).select(
        "pair_id", "probability", "predicted"
    )
    assert_same_rows(
        scores_df,
        rows_of(
            odd_tables.run(name_matcher.learned_name_matcher).drop_columns("data_split")
        ),
    )


@pytest.mark.parametrize("label", [0, 1])
def test_matcher_handles_single_class_training_data(odd_tables, tmp_path, label):
    reviews_df = odd_tables.read("name_reviews").withColumn("same_bank", lit(label))
    assert (
        name_matcher.train_matcher(reviews_df, str(tmp_path / "model"))
        .agg(F.max("probability"))
        .first()[0]
        == label
    )


def test_target_quarter_does_not_leak_into_forecast(odd_tables):
    history_df = odd_tables.read("complaints").filter(
        "NOT (ano = '2022' AND trimestre LIKE '4%')"
    )
    expected = odd_tables.run(forecast.complaints_forecast).drop_columns("actual_total")
    assert_same_rows(
        forecast.forecast_quarter(history_df, "2022_4").drop("actual_total"),
        rows_of(expected),
    )


@pytest.mark.parametrize("point_count", [1, 3, 4])
def test_one_cluster_per_point_with_few_distinct_points(spark, tmp_path, point_count):
    rating = format_string("3.%d", least("id", lit(point_count - 1)))
    ratings_df = spark.range(200).select(
        col("id").cast("string").alias("employer_name"),
        *map(rating.alias, RATING_COLUMNS),
    )
    clusters_df = workplaces.cluster_employers(ratings_df, str(tmp_path))
    assert {row.cluster_id for row in clusters_df.collect()} == set(range(point_count))
    assert (
        sum(row.employers for row in spark.read.parquet(str(tmp_path)).collect()) == 200
    )


def test_least_squares_detects_collinearity_and_constant_target(spark):
    columns = (
        "id / 10 AS x",
        "id / 5 + 1 AS twice",
        "id % 7 AS z",
        "0.1D AS flat",
        "2 * x - z AS y",
    )
    df = spark.range(50).selectExpr(*columns)
    exact_fit = fit_least_squares(df, ["x", "z"], "y")
    assert exact_fit.unique and exact_fit.coefficients == pytest.approx(
        {"x": 2, "z": -1}
    )
    assert not fit_least_squares(df, ["x", "twice"], "y").unique
    assert not fit_least_squares(df, ["x", "flat"], "y").unique
    assert fit_least_squares(df, ["x"], "flat")[3:] == (True, None)


def test_match_weights_are_recovered_from_pattern_counts():
    m_probs = [0.05, 0.05, 0.1, 0.8], [0.1, 0.9, 0], [0.02, 0.98]
    u_probs = [0.997, 0.001, 0.001, 0.001], [0.999, 0.001, 0], [0.3, 0.7]
    counts = sum(
        size * np.einsum("i,j,k", *probs)
        for size, probs in ((1e6, m_probs), (1e9, u_probs))
    )
    weights = record_linkage.fit_match_weights(counts)
    assert weights.prior == pytest.approx(np.log2(1e-3), abs=0.01)
    assert weights.bits["number"] == pytest.approx(
        [np.log2(0.1 / 0.999), np.log2(900), 0], abs=0.01
    )


def test_abbreviations_are_learned_from_confirmed_pairs_only(spark):
    # All names are synthetic.
    pairs = [(f"BCO {word} S/A CFI", f"BANCO {word} S.A. CRÉDITO", 1) for word in "ABC"]
    pairs += [(f"{word} S/A", f"{word} S.A.", 1) for word in "DEFG"]
    pairs += [(f"CX {word}", f"BANCO {word}", 0) for word in "HIJ"]
    reviews_df = spark.createDataFrame(
        pairs, "reported_name string, registry_name string, same_bank int"
    )
    rules = rewrites.learn_rewrite_rules(reviews_df)
    expected = [
        ("BCO BCO X S/A CFI", "BANCO BANCO X S.A. CRÉDITO"),
        ("CX ABCO S/A Y", "CX ABCO S.A. Y"),
        (None, None),
    ]
    reported_df = spark.createDataFrame([pair[:1] for pair in expected], "name string")
    assert_same_rows(rewrites.with_rewritten_name(reported_df, "name", rules), expected)
