"""Reports on the latest complaint metrics: rankings, trends, spikes, totals and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    median,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from bankweave import sql_terms as sql
from bankweave.domain import (
    COMPLAINTS_LAYOUT,
    clean_reported_name,
    quarter_number,
    year_quarter,
)
from bankweave.operators.ranking import last_per_key, top_n_per_key
from bankweave.plans.complaint_history import (
    ARRIVAL_ORDER,
    QUARTER_KEY,
    get_latest_complaints,
)
from bankweave.plans.names import match_banks, extract_reported_names
from bankweave.sources.tables import read_table

RANKING_SIZE = 10
PERCENTILES = [25, 50, 75, 90, 99]

# Spike thresholds: minimum complaint count, multiple of the median to exceed, and minimum quarters of history.
SPIKE_MIN_COMPLAINTS = 20
SPIKE_FACTOR = 3
SPIKE_QUARTERS = 4

# Theta sketches with 2^14 entries are exact up to that many distinct values, and within about 1% beyond that.
_SKETCH_BITS = 14


def upheld_per_million() -> Column:
    """Return an aggregate of upheld complaints per million clients, over typed rows with both counts and clients > 0."""
    is_valid = col("qtd_procedentes").isNotNull() & (col("clientes_total") > 0)
    measures = (
        col(name).cast("double") for name in ("qtd_procedentes", "clientes_total")
    )
    upheld, clients = (F.sum(when(is_valid, measure)) for measure in measures)
    return 1e6 * upheld / clients


def quarterly_complaint_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten institutions with the highest reported complaint index in each quarter and size category."""
    latest = get_latest_complaints(read_table(spark, data_dir, "complaints")).dropna(
        subset="indice"
    )
    order_by = [desc("indice"), "clean_name"]
    ranked = top_n_per_key(
        latest, ["year_quarter", "categoria"], order_by, RANKING_SIZE, "index_rank"
    )
    return ranked.select(
        "year_quarter",
        "categoria",
        "index_rank",
        "clean_name",
        "indice",
        "qtd_procedentes",
        "clientes_total",
    )


def complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes in complaints. Missing quarters yield null changes."""
    # Each name has at most one row per quarter, so window partitions are bounded by the number of quarters.
    window = Window.partitionBy("clean_name").orderBy("quarter_number")
    total = col("qtd_total")
    trailing_year_window = window.rangeBetween(-3, 0)
    latest = get_latest_complaints(read_table(spark, data_dir, "complaints"))
    return latest.withColumn(
        "quarter_number", quarter_number(col("year_quarter"))
    ).select(
        *QUARTER_KEY,
        total,
        (total - F.max(total).over(window.rangeBetween(-1, -1))).alias(
            "quarter_change"
        ),
        (total - F.max(total).over(window.rangeBetween(-4, -4))).alias("year_change"),
        F.sum(total).over(trailing_year_window).alias("trailing_total"),
        count(total).over(trailing_year_window).cast("int").alias("trailing_quarters"),
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quarters far above an institution's median, which may indicate an incident or a reporting error."""
    total = col("qtd_total")
    institution_window = Window.partitionBy("clean_name")
    latest = get_latest_complaints(read_table(spark, data_dir, "complaints")).dropna(
        subset="qtd_total"
    )
    return latest.select(
        *QUARTER_KEY,
        total,
        median(total).over(institution_window).alias("median_total"),
        count("*").over(institution_window).cast("int").alias("quarter_count"),
    ).filter(
        (col("quarter_count") >= SPIKE_QUARTERS)
        & (total >= SPIKE_MIN_COMPLAINTS)
        & (total > SPIKE_FACTOR * col("median_total"))
    )


def segment_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaints by bank segment and quarter, deduplicating banks reported under several name variants."""
    complaints = read_table(spark, data_dir, "complaints")
    banks = match_banks(
        extract_reported_names(complaints), read_table(spark, data_dir, "bank_lookup")
    ).select(
        "clean_name",
        "match.banco_id",
        coalesce("match.banco_ds_segmento", lit("unknown")).alias("segment"),
    )
    matched = get_latest_complaints(complaints).join(banks, "clean_name")
    return (
        last_per_key(matched, ["banco_id", "year_quarter"], ARRIVAL_ORDER)
        .cube("segment", "year_quarter")
        .agg(
            count("*").alias("bank_quarters"),
            F.sum(coalesce("qtd_total", lit(0))).alias("total_complaints"),
            upheld_per_million().alias("weighted_index"),
        )
    )


def approx_distinct_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name and CNPJ counts per quarter and overall, as a measure of spelling variation."""
    sketches = (
        read_table(spark, data_dir, "complaints")
        .groupBy(coalesce(year_quarter(), lit("none")).alias("year_quarter"))
        .agg(
            count("*").alias("lines"),
            theta_sketch_agg(clean_reported_name(), _SKETCH_BITS).alias("names"),
            theta_sketch_agg(COMPLAINTS_LAYOUT.typed("cnpj_if"), _SKETCH_BITS).alias(
                "numbers"
            ),
        )
    )
    overall = sketches.select(
        lit("all"),
        F.sum("lines"),
        *(theta_union_agg(sketch, _SKETCH_BITS) for sketch in ("names", "numbers")),
    )
    return sketches.union(overall).select(
        "year_quarter",
        coalesce("lines", lit(0)).alias("line_count"),
        theta_sketch_estimate("names").alias("name_estimate"),
        theta_sketch_estimate("numbers").alias("number_estimate"),
    )


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the complaint index in each quarter, with a rank error of at most 0.01%."""
    quantiles = percentile_approx(
        "indice", [percentile / 100 for percentile in PERCENTILES], 10_000
    )
    return (
        get_latest_complaints(read_table(spark, data_dir, "complaints"))
        .dropna(subset="indice")
        .groupBy("year_quarter")
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(PERCENTILES), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile_rank", "index_value"))
        .select("year_quarter", "percentile_rank", "value_count", "index_value")
    )


UPHELD_PER_MILLION_SQL = """1e6 * sum(qtd_procedentes) FILTER (clientes_total > 0)
    / sum(clientes_total) FILTER (qtd_procedentes IS NOT NULL AND clientes_total > 0)"""

RANKING_SQL = f"""
SELECT year_quarter, categoria,
       row_number() OVER (PARTITION BY year_quarter, categoria ORDER BY indice DESC, clean_name)::INT AS index_rank,
       clean_name, indice, qtd_procedentes, clientes_total
FROM {sql.LATEST_COMPLAINTS} WHERE indice IS NOT NULL QUALIFY index_rank <= 10"""

TREND_SQL = f"""
WITH c AS (SELECT clean_name, year_quarter, qtd_total, year_quarter[1:4]::INT * 4 + year_quarter[6]::INT AS n
           FROM {sql.LATEST_COMPLAINTS})
SELECT c.clean_name, c.year_quarter, c.qtd_total,
       c.qtd_total - max(p.qtd_total) FILTER (p.n = c.n - 1) AS quarter_change,
       c.qtd_total - max(p.qtd_total) FILTER (p.n = c.n - 4) AS year_change,
       (sum(p.qtd_total) FILTER (p.n BETWEEN c.n - 3 AND c.n))::BIGINT AS trailing_total,
       (count(p.qtd_total) FILTER (p.n BETWEEN c.n - 3 AND c.n))::INT AS trailing_quarters
FROM c JOIN c p USING (clean_name) GROUP BY 1, 2, 3"""

SPIKES_SQL = f"""
SELECT clean_name, year_quarter, qtd_total,
       median(qtd_total) OVER w AS median_total, (count(*) OVER w)::INT AS quarter_count
FROM {sql.LATEST_COMPLAINTS} WHERE qtd_total IS NOT NULL WINDOW w AS (PARTITION BY clean_name)
QUALIFY quarter_count >= 4 AND qtd_total >= 20 AND qtd_total > 3 * median_total"""

SEGMENT_ROLLUP_SQL = f"""
SELECT segment, year_quarter, count(*) AS bank_quarters, sum(coalesce(qtd_total, 0))::BIGINT AS total_complaints,
       {UPHELD_PER_MILLION_SQL} AS weighted_index
FROM (SELECT coalesce(banco_ds_segmento, 'unknown') AS segment, year_quarter, {sql.all_typed(COMPLAINTS_LAYOUT)}
      FROM {sql.KEYED_COMPLAINTS} JOIN {sql.best_match_sql(sql.REPORTED_NAMES)} ON probe = clean_name
      WHERE year_quarter IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY banco_id, year_quarter ORDER BY received_at DESC, line_id DESC) = 1)
GROUP BY CUBE (segment, year_quarter) HAVING count(*) > 0"""
