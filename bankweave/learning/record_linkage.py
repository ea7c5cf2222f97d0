"""Link complaints to the registry without labels, following Fellegi and Sunter, "A theory for record linkage" (1969).

Each pair of a complaint identity and a bank identity has a comparison pattern: the agreement levels of their names,
company numbers and group markers. Expectation maximization splits the pattern counts of all pairs into matches and
non-matches, which gives a match weight for each level. Pairs are counted with grouped joins, so the full cross join is
never materialized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    nullif,
    struct,
    when,
)

from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    MATCH_THRESHOLD,
    PLACEHOLDER_NAME,
    REGISTRY_MARKER,
    REPORTED_MARKER,
    clean_registry_name,
    clean_reported_name,
)
from bankweave.functions.text import normalize_name
from bankweave.operators.fields import union_sources
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import best_per_key, first_per_key
from bankweave.operators.similarity_join import similar_pairs
from bankweave.sinks.files import write_table
from bankweave.sources.tables import read_table
from bankweave.workspace import MaterializedResult, materialize, new_scratch_path, store

# Agreement levels per field. The field order matches the axes of the pattern count array.
COMPARISON_LEVELS = {
    "name": ["different", "similar", "close", "equal"],
    "number": ["different", "equal", "missing"],
    "marker": ["different", "equal"],
}
CLOSE_MATCH_THRESHOLD = 95

_DIFFERENT, _EQUAL, _MISSING = range(3)
_MENTION_KEY_COLUMNS = ["spelling", "number"]
# Sentinel for a missing company number, so that the join key is never null.
_MISSING_NUMBER = -1
_RECORD_TYPES = [
    (has_number, has_marker)
    for has_number in (False, True)
    for has_marker in (False, True)
]
_EM_ITERATIONS = 300


class MatchWeights(NamedTuple):
    """The prior log2 odds that a pair is a match, and the log2 Bayes factor for each level of each field."""

    prior: float
    bits: dict[str, list[float]]


def fit_match_weights(counts: np.ndarray) -> MatchWeights:
    """Fit match weights to ``counts[name, number, marker]`` using EM. A missing number gets zero weight."""
    name_levels, number_levels, _ = np.indices(counts.shape)
    match_probability = 1 - np.where(name_levels > 0, 0.2, 1) * np.where(
        number_levels == _EQUAL, 0.2, 1
    )
    for _ in range(_EM_ITERATIONS):
        class_counts = counts * match_probability, counts * (1 - match_probability)
        weights = []
        for axis, levels in enumerate(COMPARISON_LEVELS.values()):
            observed = np.array(levels) != "missing"
            m_counts, u_counts = (
                np.moveaxis(pair_counts, axis, 0).sum(axis=(1, 2)) + 0.5
                for pair_counts in class_counts
            )
            weights.append(
                np.log2(
                    m_counts
                    / m_counts[observed].sum()
                    * u_counts[observed].sum()
                    / u_counts
                )
                * observed
            )
        prior = np.log2((class_counts[0].sum() + 0.5) / (class_counts[1].sum() + 0.5))
        match_probability = 1 / (1 + np.exp2(-prior - sum(np.ix_(*weights))))
    return MatchWeights(
        float(prior),
        {field: values.tolist() for field, values in zip(COMPARISON_LEVELS, weights)},
    )


def link_unsupervised(
    complaints: DataFrame, banks: DataFrame, weights_path: str
) -> DataFrame:
    """Return each complaint row with its most likely registry candidate, if any, and a ``linked`` flag.

    The learned match weights are written to ``weights_path``.
    """
    raw_name = coalesce("instituicao", lit("")).alias("spelling")
    complaint_keys = complaints.select(
        "line_id", raw_name, _number(COMPLAINTS_LAYOUT.typed("cnpj_if"))
    )
    reported_cols = _identity_columns(
        clean_reported_name("spelling"), col("spelling").contains(REPORTED_MARKER)
    )
    mentions = _store_with_type_counts(
        complaint_keys.select(_MENTION_KEY_COLUMNS)
        .distinct()
        .select("*", *reported_cols)
    )

    registry_cols = _identity_columns(
        clean_registry_name(), col("nome").contains(REGISTRY_MARKER)
    )
    bank = struct("line_id", clean_registry_name().alias("name")).alias("bank")
    registry = banks.select(_number(BANKS_LAYOUT.typed("cnpj")), *registry_cols, bank)
    registry_entries = _store_with_type_counts(
        first_per_key(registry, ["name", "number", "grouped"], ["bank"])
    )

    candidates = materialize(_generate_candidates(mentions.table, registry_entries))
    weights = fit_match_weights(
        _count_comparison_patterns(candidates, mentions, registry_entries)
    )
    write_table(_weights_to_df(complaints.sparkSession, weights), weights_path)

    match_weight = sum(
        (get(lit(bits), f"{field}_level") for field, bits in weights.bits.items()),
        lit(weights.prior),
    )
    best_matches = best_per_key(
        candidates.withColumn("weight", match_weight),
        _MENTION_KEY_COLUMNS,
        "weight",
        [desc("score"), "bank"],
    )
    return join_lookup(
        complaint_keys, best_matches, _MENTION_KEY_COLUMNS, "left"
    ).select(
        "line_id",
        col("bank.line_id").alias("bank_line_id"),
        col("bank.name").alias("bank_name"),
        *(
            get(lit(levels), f"{field}_level").alias(f"{field}_agreement")
            for field, levels in COMPARISON_LEVELS.items()
        ),
        col("weight").alias("match_weight"),
        coalesce(1 / (1 + F.pow(2.0, -col("weight"))), lit(0.0)).alias(
            "match_probability"
        ),
        coalesce(col("weight") >= 0, lit(False)).alias("linked"),
    )


def _number(company_number: Column) -> Column:
    return coalesce(company_number, lit(_MISSING_NUMBER)).alias("number")


def _identity_columns(clean_name: Column, has_marker: Column) -> list[Column]:
    name = normalize_name(nullif(clean_name, lit(PLACEHOLDER_NAME)))
    return [name.alias("name"), coalesce(has_marker, lit(False)).alias("grouped")]


def _store_with_type_counts(identities: DataFrame) -> MaterializedResult:
    conditions = (
        (col("number") != _MISSING_NUMBER).eqNullSafe(n) & (col("grouped") == g)
        for n, g in _RECORD_TYPES
    )
    return store(
        identities,
        **{
            f"kind_{index}": count_if(condition)
            for index, condition in enumerate(conditions)
        },
    )


def _generate_candidates(
    mentions: DataFrame, registry_entries: MaterializedResult
) -> DataFrame:
    """Generate candidate pairs by blocking on similar name, on number, and on both. The first two include the third.

    Banks that compare identically to a mention collapse into one row, with the first bank and their count in ``pairs``.
    """
    has_number = col("number") != _MISSING_NUMBER
    score = col("score")
    registry = registry_entries.table.withColumnRenamed(
        "grouped", "bank_grouped"
    ).withColumn("bank_numbered", has_number)

    def block_on(
        df: DataFrame, join_keys: list[str], number_level: Column
    ) -> DataFrame:
        bank_groups = registry.groupBy(*join_keys, "bank_grouped", "bank_numbered")
        joined = join_lookup(
            df,
            bank_groups.agg(F.min("bank").alias("bank"), count("*").alias("pairs")),
            join_keys,
        )
        name_level = sum(
            (score >= threshold).cast("int")
            for threshold in (MATCH_THRESHOLD, CLOSE_MATCH_THRESHOLD, 100)
        )
        levels = (
            name_level,
            number_level,
            (col("grouped") == col("bank_grouped")).cast("int"),
        )
        level_cols = (
            level.alias(f"{field}_level")
            for field, level in zip(COMPARISON_LEVELS, levels)
        )
        return joined.select(*_MENTION_KEY_COLUMNS, "bank", "pairs", score, *level_cols)

    name_pairs = similar_pairs(
        mentions.select("name"), registry.select("name"), MATCH_THRESHOLD
    )
    name_matches = materialize(
        join_lookup(mentions.withColumnRenamed("name", "probe"), name_pairs, ["probe"])
    )
    return union_sources(
        block_on(
            name_matches,
            ["name"],
            when(has_number & col("bank_numbered"), _DIFFERENT).otherwise(_MISSING),
        ),
        block_on(
            mentions.filter(has_number).withColumn("score", lit(0.0)),
            ["number"],
            lit(_EQUAL),
        ),
        block_on(name_matches.filter(has_number), ["name", "number"], lit(_EQUAL)),
    )


def _count_comparison_patterns(
    candidates: DataFrame,
    mentions: MaterializedResult,
    registry_entries: MaterializedResult,
) -> np.ndarray:
    """Count all pairs by comparison pattern. Pairs agreeing on neither name nor number are derived by subtraction."""
    counts = np.zeros([len(levels) for levels in COMPARISON_LEVELS.values()])
    patterns = candidates.groupBy(
        *(f"{field}_level" for field in COMPARISON_LEVELS)
    ).agg(F.sum(col("pairs").cast("double")))
    for *pattern, pair_count in patterns.collect():
        counts[tuple(pattern)] = pair_count
    overlap_counts = counts[1:, _EQUAL]
    counts[1:, _DIFFERENT] -= overlap_counts
    counts[0, _EQUAL] -= overlap_counts.sum(axis=0)

    counts[0, _DIFFERENT] = -counts[:, [_DIFFERENT, _EQUAL]].sum(axis=(0, 1))
    counts[0, _MISSING] = -counts[:, _MISSING].sum(axis=0)
    for mention_type, (has_number, has_marker) in enumerate(_RECORD_TYPES):
        for bank_type, (bank_has_number, bank_has_marker) in enumerate(_RECORD_TYPES):
            pair_count = (
                mentions.measures[f"kind_{mention_type}"]
                * registry_entries.measures[f"kind_{bank_type}"]
            )
            counts[
                0,
                _DIFFERENT if has_number and bank_has_number else _MISSING,
                int(has_marker == bank_has_marker),
            ] += pair_count
    return counts


def _weights_to_df(spark: SparkSession, weights: MatchWeights) -> DataFrame:
    rows = [{"field": "prior", "agreement": None, "bits": weights.prior}]
    for field, levels in COMPARISON_LEVELS.items():
        level_weights = zip(levels, weights.bits[field])
        rows += [
            {"field": field, "agreement": level, "bits": bits}
            for level, bits in level_weights
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def unsupervised_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link complaint rows to registry banks, using match weights learned without labelled data."""
    complaints = read_table(spark, data_dir, "complaints")
    banks = read_table(spark, data_dir, "banks")
    return link_unsupervised(
        complaints, banks, new_scratch_path(spark, "agreement-weights")
    )
