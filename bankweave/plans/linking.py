"""Link complaints and employers to banks, using strategies from strict to increasingly lenient matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, when

from bankweave import sql_terms as sql
from bankweave.domain import (
    COMPLAINTS_LAYOUT,
    LOOKUP_COLUMNS,
    MATCH_THRESHOLD,
    clean_registry_name,
    clean_reported_name,
)
from bankweave.functions.text import normalize_name, tokenize_name
from bankweave.operators.approximate_join import approximate_matches
from bankweave.operators.containment import containment_join
from bankweave.operators.fields import first_rejection_reason
from bankweave.operators.graph import propagate_labels
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import best_per_key
from bankweave.operators.similarity_join import (
    best_matches,
    find_closest_pairs,
    similar_pairs,
)
from bankweave.plans.names import (
    count_names,
    link_to_banks,
    read_lookup_names,
    extract_reported_names,
)
from bankweave.sources.tables import read_ratings, read_table
from bankweave.workspace import materialize


def first_bank_per_cnpj(lookup: DataFrame) -> DataFrame:
    """Return the lowest bank id (``number_banco_id``) for each CNPJ (``number``) in the lookup table."""
    grouped_by_cnpj = lookup.dropna(subset="banco_nr_cnpj").groupBy(
        col("banco_nr_cnpj").alias("number")
    )
    return grouped_by_cnpj.agg(F.min("banco_id").alias("number_banco_id"))


def link_by_cascade(complaints: DataFrame, lookup: DataFrame) -> DataFrame:
    """Link each row to a bank by CNPJ, then exact name, then fuzzy name. Rows matched by CNPJ skip the name search."""
    records = complaints.select(
        "line_id", "instituicao", COMPLAINTS_LAYOUT.typed("cnpj_if").alias("number")
    )
    has_cnpj_match = col("number_banco_id").isNotNull()
    cnpj_joined = join_lookup(
        records, first_bank_per_cnpj(lookup), ["number"], "left"
    ).select(
        "line_id",
        "number_banco_id",
        when(~has_cnpj_match, clean_reported_name()).alias("clean_name"),
    )
    score = col("score")
    link_rule = first_rejection_reason(
        {
            "number": has_cnpj_match,
            "exact": score == 100,
            "fuzzy": score.isNotNull(),
            "none": lit(True),
        }
    )
    bank_id = coalesce("number_banco_id", "match.banco_id")
    linked = link_to_banks(materialize(cnpj_joined), lookup, "left")
    return linked.select(
        "line_id", link_rule.alias("link_rule"), bank_id.alias("banco_id"), score
    )


def link_normalized_names(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``folded_name``, ``banco_id`` and ``score`` to distinct clean names. Ties are broken by lowest id."""
    normalized_names = materialize(
        names.select("clean_name", normalize_name("clean_name").alias("probe"))
    )
    banks = lookup.groupBy(normalize_name("banco_ds_nome").alias("name")).agg(
        F.min("banco_id").alias("banco_id")
    )
    pairs = materialize(
        find_closest_pairs(
            normalized_names.select("probe"), banks.select("name"), MATCH_THRESHOLD
        )
    )
    matches = best_per_key(
        join_lookup(pairs, banks, ["name"]), ["probe"], "score", ["banco_id"]
    )
    linked = join_lookup(normalized_names, matches, ["probe"], "left")
    return linked.select(
        "clean_name", col("probe").alias("folded_name"), "banco_id", "score"
    )


def link_by_spelling_chains(names: DataFrame, lookup_names: DataFrame) -> DataFrame:
    """Add ``hops`` and ``lookup_name`` to distinct clean names, using the shortest path through similar spellings.

    Only names without a direct match are probed, which avoids pairing up the many spellings of a popular bank.
    """
    names = materialize(names.select("clean_name"))
    matches = best_matches(names, lookup_names, MATCH_THRESHOLD)
    direct_matches = materialize(
        matches.drop("score").toDF("clean_name", "lookup_name")
    )
    edges = similar_pairs(
        names.join(direct_matches, "clean_name", "left_anti"), names, MATCH_THRESHOLD
    )
    propagated = propagate_labels(
        direct_matches, edges.filter(col("score") < 100).select("name", "probe")
    )
    links = propagated.withColumn("hops", col("hops") + 1).toDF(
        "clean_name", "hops", "lookup_name"
    )
    return names.join(links, "clean_name", "left")


def match_employers(ratings: DataFrame, banks: DataFrame) -> DataFrame:
    """For each employer, count the registry rows containing all its name tokens and pick the one with the fewest tokens.

    Both sides are reduced to distinct token sets first, so duplicate and equivalent names are compared once.
    """
    employer_names = ratings.select("employer_name").dropna().distinct()
    employers = materialize(
        employer_names.withColumn("brand", tokenize_name("employer_name"))
    )
    sort_key = struct(size("words").alias("size"), "line_id", "name")
    registry = materialize(
        banks.select("line_id", clean_registry_name().alias("name"))
        .withColumn("words", tokenize_name("name"))
        .groupBy("words")
        .agg(count("*").alias("lines"), F.min(sort_key).alias("bank"))
    )
    candidates_by_brand = containment_join(
        employers, registry, "brand", "words"
    ).groupBy("brand")
    matches = candidates_by_brand.agg(
        F.sum("lines").alias("lines"), F.min("bank").alias("bank")
    )
    return employers.join(matches, "brand", "left").select(
        "employer_name",
        coalesce("lines", lit(0)).alias("candidates"),
        col("bank.line_id").alias("bank_line_id"),
        col("bank.name").alias("bank_name"),
        (size("brand") / col("bank.size")).alias("word_share"),
    )


def _read_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_names(
        extract_reported_names(read_table(spark, data_dir, "complaints"))
    )


def fuzzy_link_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the full complaint history to the bank lookup table by highest name similarity."""
    complaints = read_table(spark, data_dir, "complaints").select(
        "line_id", clean_reported_name().alias("clean_name")
    )
    linked = link_to_banks(complaints, read_table(spark, data_dir, "bank_lookup"))
    return linked.select("line_id", "clean_name", "match.*", "score")


def link_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each complaint row to a bank by CNPJ, exact name or fuzzy name, and record which rule matched."""
    return link_by_cascade(
        read_table(spark, data_dir, "complaints"),
        read_table(spark, data_dir, "bank_lookup"),
    )


def folded_name_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link complaint names to banks regardless of case, accents, punctuation and spacing."""
    return link_normalized_names(
        _read_distinct_names(spark, data_dir),
        read_table(spark, data_dir, "bank_lookup"),
    )


def spelling_chain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link badly misspelt names to banks transitively, through other reported spellings."""
    return link_by_spelling_chains(
        _read_distinct_names(spark, data_dir), read_lookup_names(spark, data_dir)
    )


def approx_fuzzy_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link complaint names to a very large lookup table cheaply, allowing some false negatives but no false positives."""
    names = extract_reported_names(read_table(spark, data_dir, "complaints"))
    matches = approximate_matches(
        names, read_lookup_names(spark, data_dir), MATCH_THRESHOLD
    )
    return matches.toDF("clean_name", "lookup_name", "score")


def employer_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each employer to a registry bank by its brand, which is usually a few words of the legal name."""
    return match_employers(
        read_ratings(spark, data_dir), read_table(spark, data_dir, "banks")
    )


LINKED_COMPLAINTS_SQL = f"""
SELECT line_id, clean_name, {", ".join(LOOKUP_COLUMNS)}, score
FROM {sql.KEYED_COMPLAINTS} JOIN {sql.best_match_sql(sql.REPORTED_NAMES)} ON probe = clean_name"""

LINK_CASCADE_SQL = f"""
SELECT line_id,
       CASE WHEN by_number IS NOT NULL THEN 'number' WHEN clean_name = banco_ds_nome THEN 'exact'
            WHEN score IS NOT NULL THEN 'fuzzy' ELSE 'none' END AS link_rule,
       coalesce(by_number, banco_id) AS banco_id, CASE WHEN by_number IS NULL THEN score END AS score
FROM {sql.KEYED_COMPLAINTS}
LEFT JOIN (SELECT banco_nr_cnpj AS number, min(banco_id) AS by_number FROM bank_lookup GROUP BY 1)
  ON number = {sql.typed(COMPLAINTS_LAYOUT["cnpj_if"])}
LEFT JOIN {sql.best_match_sql(sql.REPORTED_NAMES)} ON probe = clean_name"""
