"""Correlation and regression analysis of banks' employer ratings against their upheld complaint rates."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    log1p,
    stddev_pop,
    when,
)

from bankweave import sql_terms as sql
from bankweave.domain import (
    EMPLOYERS_LAYOUT,
    PERCENTAGE_COLUMNS,
    RATING_COLUMNS,
    clean_registry_name,
)
from bankweave.learning.least_squares import RELATIVE_TOLERANCE, fit_least_squares
from bankweave.plans.complaint_history import get_latest_complaints
from bankweave.plans.complaint_reports import UPHELD_PER_MILLION_SQL, upheld_per_million
from bankweave.sources.tables import read_ratings, read_table

SCORE_COLUMNS = [*RATING_COLUMNS, *PERCENTAGE_COLUMNS]


def compute_complaint_rates(complaints: DataFrame) -> DataFrame:
    """Compute each clean name's ``rate`` of upheld complaints per million clients from its latest records.

    Names with a null rate are dropped.
    """
    return (
        get_latest_complaints(complaints)
        .groupBy("clean_name")
        .agg(upheld_per_million().alias("rate"))
        .dropna(subset="rate")
    )


def correlate_ratings(complaints: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each rating and percentage, averaged per bank, with the complaint rate."""
    banks = _average_scores_by_name(_parse_scores(ratings), SCORE_COLUMNS).join(
        compute_complaint_rates(complaints), "clean_name"
    )
    rate = when(col("value").isNotNull(), col("rate"))
    pairs = banks.unpivot("rate", SCORE_COLUMNS, "rating_name", "value").select(
        "rating_name", "value", rate.alias("rate")
    )
    # Null placeholder rows do not affect the aggregates, and keep a rating in the result when no bank has both values.
    placeholders = ratings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(SCORE_COLUMNS)), lit(None), lit(None)
    )

    def nonzero_stddev(name: str) -> Column:
        return when(stddev_pop(name) > RELATIVE_TOLERANCE * avg(name), stddev_pop(name))

    return (
        pairs.union(placeholders)
        .groupBy("rating_name")
        .agg(
            count("value").alias("bank_count"),
            avg("value").alias("mean_rating"),
            avg("rate").alias("mean_rate"),
            (
                covar_pop("value", "rate")
                / (nonzero_stddev("value") * nonzero_stddev("rate"))
            ).alias("correlation"),
        )
    )


def regress_rates(complaints: DataFrame, ratings: DataFrame) -> DataFrame:
    """Regress ln(1 + rate) on the seven ratings, using only rows that have all seven.

    The coefficients and R-squared are null if the solution is not unique.
    """
    predictors = _average_scores_by_name(
        _parse_scores(ratings).dropna(subset=RATING_COLUMNS), RATING_COLUMNS
    )
    banks = predictors.join(
        compute_complaint_rates(complaints), "clean_name"
    ).withColumn("target", log1p("rate"))
    fit = fit_least_squares(banks, RATING_COLUMNS, "target")
    terms = [
        {
            "term": term,
            "coefficient": coefficient if fit.unique else None,
            "bank_count": fit.observations,
            "r_squared": fit.r_squared if fit.unique else None,
        }
        for term, coefficient in {
            "intercept": fit.intercept,
            **fit.coefficients,
        }.items()
    ]
    schema = "term string, coefficient double, bank_count bigint, r_squared double"
    return ratings.sparkSession.createDataFrame(pa.Table.from_pylist(terms), schema)


def _parse_scores(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        clean_registry_name().alias("clean_name"),
        *map(EMPLOYERS_LAYOUT.typed, SCORE_COLUMNS),
    )


def _average_scores_by_name(scores: DataFrame, columns: list[str]) -> DataFrame:
    return scores.groupBy("clean_name").agg(
        *(avg(name).alias(name) for name in columns)
    )


def ratings_complaints_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each employer rating with the banks' rate of upheld complaints, counting each bank once."""
    return correlate_ratings(
        read_table(spark, data_dir, "complaints"), read_ratings(spark, data_dir)
    )


def complaint_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of the banks' rate of upheld complaints on their seven employer ratings."""
    return regress_rates(
        read_table(spark, data_dir, "complaints"), read_ratings(spark, data_dir)
    )


COMPLAINT_RATES_SQL = f"""
SELECT clean_name, {UPHELD_PER_MILLION_SQL} AS rate FROM {sql.LATEST_COMPLAINTS} GROUP BY 1 HAVING rate IS NOT NULL"""

RATING_CORRELATIONS_SQL = f"WITH rates AS ({COMPLAINT_RATES_SQL})" + " UNION ALL".join(
    f"""
    SELECT '{name}' AS rating_name, count(*) AS bank_count, avg(v) AS mean_rating, avg(rate) AS mean_rate,
           CASE WHEN min(v) < max(v) AND min(rate) < max(rate) THEN corr(v, rate) END AS correlation
    FROM (SELECT {sql.clean_registry_name()} AS clean_name, avg({sql.typed(EMPLOYERS_LAYOUT[name])}) AS v
          FROM {sql.ALL_RATINGS} GROUP BY 1 HAVING v IS NOT NULL)
    JOIN rates USING (clean_name)""" for name in SCORE_COLUMNS
)
