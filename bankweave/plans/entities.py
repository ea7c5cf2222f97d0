"""Entity resolution: map name variants and CNPJs (company numbers) to institutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, min_by, struct

from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    MATCH_THRESHOLD,
    PLACEHOLDER_NAME,
    clean_registry_name,
    clean_reported_name,
)
from bankweave.operators.clustering import cluster_names
from bankweave.operators.fields import union_sources
from bankweave.operators.graph import connected_components, greedy_matching
from bankweave.operators.joins import join_lookup
from bankweave.operators.similarity_join import NameSearch
from bankweave.plans.names import count_names, read_lookup_names, extract_reported_names
from bankweave.sinks.files import write_table
from bankweave.sources.tables import read_table
from bankweave.workspace import materialize, new_scratch_path


def cluster_spellings(name_counts: DataFrame) -> DataFrame:
    """Cluster ``(clean_name, line_count)`` rows by transitive similarity, adding ``standard_name`` and ``cluster_size``."""
    names = materialize(name_counts)
    components = cluster_names(names.select("clean_name"), MATCH_THRESHOLD).toDF(
        "clean_name", "cluster"
    )
    joined = names.join(components, "clean_name", "left")
    members = materialize(
        joined.withColumn("cluster", coalesce("cluster", "clean_name"))
    )
    clusters = members.groupBy("cluster").agg(
        _most_frequent("clean_name", "line_count").alias("standard_name"),
        count("*").alias("cluster_size"),
    )
    return join_lookup(members, clusters, ["cluster"]).drop("cluster")


def resolve_institution_entities(mentions: DataFrame) -> DataFrame:
    """Map each name to its institution's most frequent name and CNPJ, given one ``(bank_name, number)`` row per mention.

    Names and CNPJs are both nodes of a bipartite graph, so the edge count grows linearly, not quadratically, with the
    number of names that share a CNPJ.
    """
    valid_mentions = mentions.toDF("bank_name", "number").filter(
        ~col("bank_name").isin("", PLACEHOLDER_NAME)
    )
    # Prefix name nodes so that an all-digit name cannot collide with a CNPJ node.
    name_node = concat(lit("="), "bank_name")
    counts = materialize(
        valid_mentions.groupBy("bank_name", "number")
        .count()
        .withColumn("node", name_node)
    )
    components = connected_components(
        counts.select("node", col("number").cast("string"))
    )
    component = coalesce("component", "node").alias("component")
    joined = join_lookup(counts, components, ["node"], "left")
    members = materialize(joined.select(component, "bank_name", "number", "count"))

    def count_mentions(value_col: str) -> DataFrame:
        return (
            members.dropna(subset=value_col)
            .groupBy("component", value_col)
            .agg(F.sum("count").alias("count"))
        )

    def summarize_components(
        value_col: str, master_col: str, count_col: str
    ) -> DataFrame:
        master_value = _most_frequent(value_col, "count").alias(master_col)
        return (
            count_mentions(value_col)
            .groupBy("component")
            .agg(master_value, count("*").alias(count_col))
        )

    name_summary = summarize_components("bank_name", "master_name", "name_count")
    cnpj_summary = summarize_components("number", "master_cnpj", "number_count")
    institutions = name_summary.join(cnpj_summary, "component", "left").fillna(
        0, "number_count"
    )
    resolved = join_lookup(members, institutions, ["component"])
    return resolved.select(
        "bank_name", "master_name", "master_cnpj", "name_count", "number_count"
    ).distinct()


def match_names_one_to_one(left: DataFrame, right: DataFrame) -> DataFrame:
    """Greedily match two sets of names one-to-one, highest score first. Exact matches skip the similarity search."""
    search = NameSearch(left, right)
    pairs = search.similar_pairs(search.inexact, MATCH_THRESHOLD)
    candidates = pairs.join(
        search.indexed.filter(~col("probing")), "name", "left_semi"
    ).select(pairs.columns)
    return search.equal_pairs().union(greedy_matching(candidates))


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def bank_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry and complaint names by transitive similarity and assign each cluster a canonical spelling."""
    registry = read_table(spark, data_dir, "banks").select(clean_registry_name())
    return cluster_spellings(
        count_names(
            extract_reported_names(read_table(spark, data_dir, "complaints")).union(
                registry
            )
        )
    )


def bank_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names and CNPJs from three sources into institutions, each with a master name and CNPJ."""
    mentions = union_sources(
        read_table(spark, data_dir, "banks").select(
            clean_registry_name(), BANKS_LAYOUT.typed("cnpj")
        ),
        read_table(spark, data_dir, "complaints").select(
            clean_reported_name(), COMPLAINTS_LAYOUT.typed("cnpj_if")
        ),
        read_table(spark, data_dir, "bank_lookup").select(
            "banco_ds_nome", "banco_nr_cnpj"
        ),
    )
    return write_table(
        resolve_institution_entities(mentions),
        new_scratch_path(spark, "master-records"),
    )


def one_to_one_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match registry names to trusted lookup names one-to-one, so that similar names never share a match."""
    registry = read_table(spark, data_dir, "banks").select(
        clean_registry_name().alias("name")
    )
    return match_names_one_to_one(registry, read_lookup_names(spark, data_dir)).toDF(
        "registry_name", "lookup_name", "score"
    )
