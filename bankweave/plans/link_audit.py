"""Audit name matching quality: near misses, ambiguous matches, conflicts and threshold selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    inline_outer,
    lit,
    sequence,
    sha2,
    struct,
    try_divide,
    when,
)

from bankweave import sql_terms as sql
from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    MATCH_THRESHOLD,
    clean_registry_name,
    clean_reported_name,
)
from bankweave.functions.similarity import indel_ratio
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import top_n_per_key
from bankweave.operators.similarity_join import (
    best_matches,
    find_closest_pairs,
    similar_pairs,
    similarity_self_join,
)
from bankweave.plans.linking import first_bank_per_cnpj
from bankweave.plans.names import (
    count_names,
    link_to_banks,
    read_lookup_names,
    extract_reported_names,
)
from bankweave.sources.tables import read_table
from bankweave.workspace import materialize, store

NEAR_MISS_THRESHOLD = 85
NEAR_MISSES_PER_NAME = 3
SAMPLE_SIZE_PER_BAND = 20


def clean_pair_score() -> Column:
    """Return the similarity score of a labelled pair's cleaned names."""
    return indel_ratio(
        clean_reported_name("reported_name"), clean_registry_name("registry_name")
    )


def _best_match_order() -> list[Column]:
    return [desc("score"), col("name")]


def _load_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        count_names(extract_reported_names(read_table(spark, data_dir, "complaints")))
    )


def name_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the name pairs in ``name_reviews`` before and after cleaning."""
    scored = read_table(spark, data_dir, "name_reviews").select(
        "pair_id",
        indel_ratio("reported_name", "registry_name").alias("raw_score"),
        clean_pair_score().alias("clean_score"),
    )
    return scored.withColumn(
        "is_match", coalesce(col("clean_score") >= MATCH_THRESHOLD, lit(False))
    )


def unmatched_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unmatched name with up to three near-miss candidates, for manual linking."""
    name_counts = _load_name_counts(spark, data_dir)
    lookup_names = read_lookup_names(spark, data_dir)
    pairs = find_closest_pairs(
        name_counts.select("clean_name"),
        lookup_names,
        NEAR_MISS_THRESHOLD,
        NEAR_MISSES_PER_NAME,
    )
    top_candidates = (
        top_n_per_key(
            pairs, ["probe"], _best_match_order(), NEAR_MISSES_PER_NAME, "rank"
        )
        .groupBy(col("probe").alias("clean_name"))
        .agg(
            F.max("score").alias("best"),
            collect_list(struct("rank", "name", "score")).alias("nearest"),
        )
    )
    return (
        name_counts.join(top_candidates, "clean_name", "left")
        .filter(coalesce("best", lit(0)) < MATCH_THRESHOLD)
        .select("clean_name", "line_count", inline_outer("nearest"))
        .select(
            "clean_name",
            coalesce("rank", lit(0)).alias("candidate_rank"),
            "line_count",
            col("name").alias("candidate_name"),
            "score",
        )
    )


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint names that meet the threshold for multiple bank names, where the best match may be wrong."""
    name_counts = _load_name_counts(spark, data_dir)
    pairs = materialize(
        similar_pairs(
            name_counts.select("clean_name"),
            read_lookup_names(spark, data_dir),
            MATCH_THRESHOLD,
        )
    )
    ambiguous = (
        pairs.groupBy("probe")
        .agg(count("*").alias("candidates"))
        .filter(col("candidates") >= 2)
    )
    pivot_columns = [
        F.max(when(col("rank") == rank, col(column))).alias(f"{prefix}_{column}")
        for rank, prefix in enumerate(["best", "second"], start=1)
        for column in ("name", "score")
    ]
    top_two = (
        top_n_per_key(pairs, ["probe"], _best_match_order(), 2, "rank")
        .groupBy("probe")
        .agg(*pivot_columns)
    )
    return name_counts.join(
        ambiguous.join(top_two, "probe").withColumnRenamed("probe", "clean_name"),
        "clean_name",
    )


def fuzzy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched names and rows at each threshold from 85 to 100, raw and cleaned, with one similarity search."""
    name_forms = create_map(
        lit("raw"), col("instituicao"), lit("clean"), clean_reported_name()
    )
    name_counts = store(
        read_table(spark, data_dir, "complaints").groupBy("instituicao").count(),
        all_lines=F.sum("count"),
    )
    names = name_counts.table.select(
        explode(name_forms).alias("name_form", "probe"), "count"
    )
    matches = best_matches(
        names.select("probe"), read_lookup_names(spark, data_dir), NEAR_MISS_THRESHOLD
    )
    row_counts = [
        F.sum(when(col("name_form") == form, col("count"))).alias(form)
        for form in ("raw", "clean")
    ]
    # Union and aggregate so that one shuffle both sums a name's raw and clean row counts and attaches its score.
    scored = (
        names.unionByName(matches, allowMissingColumns=True)
        .groupBy("probe")
        .agg(F.max("score").alias("score"), *row_counts)
    )
    thresholds_met = explode(
        sequence(lit(NEAR_MISS_THRESHOLD), floor("score").cast("int"))
    ).alias("threshold")
    zero_count_rows = spark.range(NEAR_MISS_THRESHOLD, 101, numPartitions=1).select(
        explode(lit(["raw", "clean"])), col("id").cast("int"), lit(0)
    )
    return (
        scored.filter(col("score").isNotNull())
        .unpivot("score", ["raw", "clean"], "name_form", "lines")
        .select("name_form", thresholds_met, "lines")
        .union(zero_count_rows)
        .groupBy("name_form", "threshold")
        .agg(
            count_if(col("lines") > 0).alias("matched_names"),
            F.sum("lines").alias("matched_lines"),
        )
        .withColumn(
            "line_share",
            col("matched_lines")
            / lit(name_counts.measures["all_lines"]).cast("double"),
        )
    )


def registry_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all pairs of registry names that the fuzzy match could confuse, and whether they share a CNPJ."""
    registry = read_table(spark, data_dir, "banks").select(
        clean_registry_name().alias("name"), BANKS_LAYOUT.typed("cnpj")
    )
    pairs = store(similarity_self_join(registry.select("name"), MATCH_THRESHOLD))
    name_cnpjs = registry.dropna().distinct()
    same_cnpj_pairs = (
        join_lookup(name_cnpjs.toDF("name_a", "cnpj"), pairs, ["name_a"])
        .join(name_cnpjs.toDF("name_b", "cnpj"), ["name_b", "cnpj"], "left_semi")
        .select("name_a", "name_b", lit(True).alias("same_number"))
        .distinct()
    )
    return pairs.table.join(same_cnpj_pairs, ["name_a", "name_b"], "left").fillna(
        False, "same_number"
    )


def number_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints whose reported CNPJ differs from that of the bank matched by name."""
    lookup = read_table(spark, data_dir, "bank_lookup")
    name_cnpj_counts = materialize(
        read_table(spark, data_dir, "complaints")
        .groupBy(
            clean_reported_name().alias("clean_name"),
            COMPLAINTS_LAYOUT.typed("cnpj_if").alias("number"),
        )
        .agg(count("*").alias("line_count"))
    )
    conflicts = link_to_banks(name_cnpj_counts.dropna(), lookup).filter(
        col("match.banco_nr_cnpj") != col("number")
    )
    return join_lookup(
        conflicts, first_bank_per_cnpj(lookup), ["number"], "left"
    ).select(
        "clean_name",
        col("number").alias("reported_cnpj"),
        "line_count",
        col("match.banco_id").alias("name_banco_id"),
        col("match.banco_nr_cnpj").alias("name_cnpj"),
        "score",
        "number_banco_id",
    )


def threshold_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the labelled pairs at every threshold, to validate or tune the current one."""
    histogram = (
        read_table(spark, data_dir, "name_reviews")
        .filter(col("same_bank").isin(0, 1))
        .select(
            "same_bank", coalesce(floor(clean_pair_score()), lit(-1)).alias("reached")
        )
        .groupBy("same_bank", "reached")
        .count()
    )
    # Add a zero-count row so that every threshold appears in the result even when there are no labelled pairs.
    padded = histogram.union(
        spark.range(1, numPartitions=1).select(lit(0), lit(0), lit(0))
    )
    predicted_match = col("reached") >= col("threshold")
    actual_match = col("same_bank") == 1
    confusion_conditions = {
        "true_matches": predicted_match & actual_match,
        "false_matches": predicted_match & ~actual_match,
        "missed_matches": ~predicted_match & actual_match,
        "true_rejects": ~predicted_match & ~actual_match,
    }
    true_positives = col("true_matches")
    return (
        padded.withColumn("threshold", explode(sequence(lit(0), lit(100))))
        .groupBy("threshold")
        .agg(
            *(
                F.sum(col("count") * condition.cast("int")).alias(name)
                for name, condition in confusion_conditions.items()
            )
        )
        .withColumn(
            "match_precision",
            try_divide(true_positives, true_positives + col("false_matches")),
        )
        .withColumn(
            "match_recall",
            try_divide(true_positives, true_positives + col("missed_matches")),
        )
    )


def match_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 20 inexact matches per two-point score band, for manual review."""
    names = extract_reported_names(read_table(spark, data_dir, "complaints"))
    matches = best_matches(names, read_lookup_names(spark, data_dir), MATCH_THRESHOLD)
    renamed_matches = matches.toDF("clean_name", "lookup_name", "score")
    score_band = (floor(col("score") / 2) * 2).cast("int")
    inexact_matches = materialize(
        renamed_matches.filter(col("score") < 100).withColumn("score_band", score_band)
    )
    band_sizes = inexact_matches.groupBy("score_band").agg(
        count("*").alias("band_size")
    )
    sample = top_n_per_key(
        inexact_matches,
        ["score_band"],
        [sha2("clean_name", 256)],
        SAMPLE_SIZE_PER_BAND,
        "rank",
    )
    return sample.join(band_sizes, "score_band").select(
        *inexact_matches.columns, "band_size"
    )


PAIR_SCORES_SQL = f"""
SELECT pair_id, raw_score, clean_score, coalesce(clean_score >= 90, false) AS is_match FROM (
    SELECT pair_id, {sql.score("reported_name", "registry_name")} AS raw_score, {sql.score("a", "b")} AS clean_score
    FROM (SELECT *, {sql.clean_reported_name("reported_name")} AS a, {sql.clean_registry_name("registry_name")} AS b
          FROM name_reviews))"""

NEAR_MISSES_SQL = f"""
SELECT clean_name, (count(name) OVER (w ORDER BY score DESC, name))::INT AS candidate_rank, line_count,
       name AS candidate_name, score
FROM {sql.NAME_COUNTS} LEFT JOIN {sql.similar_pairs(sql.REPORTED_NAMES, sql.LOOKUP_NAMES, 85)} ON probe = clean_name
WINDOW w AS (PARTITION BY clean_name)
QUALIFY candidate_rank <= 3 AND coalesce(max(score) OVER w, 0) < 90"""

AMBIGUOUS_MATCHES_SQL = f"""
SELECT clean_name, line_count, len(names) AS candidates,
       names[1] AS best_name, scores[1] AS best_score, names[2] AS second_name, scores[2] AS second_score
FROM {sql.NAME_COUNTS}
JOIN (SELECT probe, list(name ORDER BY score DESC, name) AS names, list(score ORDER BY score DESC) AS scores
      FROM {sql.similar_pairs(sql.REPORTED_NAMES, sql.LOOKUP_NAMES)} GROUP BY 1) ON probe = clean_name
WHERE len(names) >= 2"""

THRESHOLD_SWEEP_SQL = f"""
WITH forms AS (SELECT 'raw' AS form, instituicao AS text FROM complaints
               UNION ALL SELECT 'clean', clean_name FROM {sql.KEYED_COMPLAINTS}),
     best AS (SELECT probe, max(score) AS score
              FROM {sql.similar_pairs("SELECT text FROM forms", sql.LOOKUP_NAMES, 85)} GROUP BY 1)
SELECT name_form, threshold, count(DISTINCT text) AS matched_names, count(text) AS matched_lines,
       count(text) / (SELECT nullif(count(*), 0) FROM complaints) AS line_share
FROM (SELECT unnest(['raw', 'clean']) AS name_form, range::INT AS threshold FROM range(85, 101))
LEFT JOIN (forms JOIN best ON probe = text) ON form = name_form AND score >= threshold GROUP BY 1, 2"""

NEAR_DUPLICATES_SQL = f"""
WITH numbers AS (SELECT {sql.clean_registry_name()} AS bank, {sql.typed(BANKS_LAYOUT["cnpj"])} AS cnpj FROM banks)
SELECT probe AS name_a, name AS name_b, score,
       EXISTS (FROM numbers a JOIN numbers b USING (cnpj) WHERE a.bank = probe AND b.bank = name) AS same_number
FROM {sql.similar_pairs("SELECT bank FROM numbers", "SELECT bank FROM numbers")} WHERE probe < name"""

NUMBER_NAME_CONFLICTS_SQL = f"""
SELECT clean_name, reported_cnpj, line_count, banco_id AS name_banco_id, banco_nr_cnpj AS name_cnpj, score,
       (SELECT min(b.banco_id) FROM bank_lookup b WHERE b.banco_nr_cnpj = reported_cnpj) AS number_banco_id
FROM (SELECT clean_name, {sql.typed(COMPLAINTS_LAYOUT["cnpj_if"])} AS reported_cnpj, count(*) AS line_count
      FROM {sql.KEYED_COMPLAINTS} GROUP BY 1, 2)
JOIN {sql.best_match_sql(sql.REPORTED_NAMES)} ON probe = clean_name AND banco_nr_cnpj <> reported_cnpj"""

PRECISION_RECALL_SQL = f"""
WITH labelled AS (
    SELECT same_bank, coalesce(clean_score, -1) AS score FROM name_reviews JOIN ({PAIR_SCORES_SQL}) USING (pair_id))
SELECT range::INT AS threshold,
       count(*) FILTER (same_bank = 1 AND score >= range) AS true_matches,
       count(*) FILTER (same_bank = 0 AND score >= range) AS false_matches,
       count(*) FILTER (same_bank = 1 AND score < range) AS missed_matches,
       count(*) FILTER (same_bank = 0 AND score < range) AS true_rejects,
       true_matches / nullif(true_matches + false_matches, 0) AS match_precision,
       true_matches / nullif(true_matches + missed_matches, 0) AS match_recall
FROM range(101) LEFT JOIN labelled ON same_bank IN (0, 1) GROUP BY range"""

REVIEW_SAMPLE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY score_band) AS band_size
FROM (SELECT probe AS clean_name, banco_ds_nome AS lookup_name, score, (floor(score / 2) * 2)::INT AS score_band
      FROM {sql.best_match_sql(sql.REPORTED_NAMES)} WHERE score < 100)
QUALIFY row_number() OVER (PARTITION BY score_band ORDER BY sha256(clean_name)) <= 20"""
