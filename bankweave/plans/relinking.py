"""Persist links from complaint names to banks and update them incrementally as the lookup table changes.

Each version also stores all pairs that meet the threshold and the lookup names that were searched. After a change,
only new lookup names need a search; a name whose bank was removed falls back to its next-best stored match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bankweave import sql_terms as sql
from bankweave.domain import MATCH_THRESHOLD
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import best_per_key
from bankweave.operators.similarity_join import PAIR_SCHEMA, similar_pairs
from bankweave.plans.lookup import (
    UPDATED_LOOKUP_SQL,
    apply_changes,
    read_lookup_and_changes,
)
from bankweave.plans.names import count_names, extract_reported_names
from bankweave.sinks.batches import BatchTable
from bankweave.sources.tables import read_table
from bankweave.workspace import MaterializedResult, materialize, new_scratch_path, store


def link_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the link table. Each batch is a full snapshot and the latest is current. ``banco_id`` is null if unmatched."""
    return BatchTable(
        spark, path, "clean_name string, line_count bigint, banco_id bigint"
    )


def store_links(name_counts: DataFrame, lookup: DataFrame, table: BatchTable) -> None:
    """Recompute all links and append them as a new version."""
    names = materialize(name_counts)
    banks = _first_bank_per_name(lookup)
    pairs = similar_pairs(
        names.select("clean_name"), banks.table.select("name"), MATCH_THRESHOLD
    )
    _append_link_version(names, pairs, banks, table)


def update_links(lookup: DataFrame, table: BatchTable) -> DataFrame:
    """Incrementally append a version equivalent to a full recompute against ``lookup``, and return the changed links."""
    version = table.last_id()
    old_links = table.read(version)
    banks = _first_bank_per_name(lookup)
    added_names = banks.table.select("name").join(
        table.read_attached("searched", "name string", version), "name", "left_anti"
    )
    retained_pairs = join_lookup(
        table.read_attached("pairs", PAIR_SCHEMA, version), banks, ["name"], "left_semi"
    )
    pairs = retained_pairs.unionByName(
        similar_pairs(old_links.select("clean_name"), added_names, MATCH_THRESHOLD)
    )
    _append_link_version(old_links.drop("banco_id"), pairs, banks, table)

    new_links = table.read(version + 1).select(
        "clean_name", col("banco_id").alias("new_banco_id")
    )
    joined = old_links.withColumnRenamed("banco_id", "old_banco_id").join(
        new_links, "clean_name"
    )
    return joined.filter(~col("old_banco_id").eqNullSafe(col("new_banco_id")))


def _first_bank_per_name(lookup: DataFrame) -> MaterializedResult:
    return store(
        lookup.groupBy(col("banco_ds_nome").alias("name")).agg(
            F.min("banco_id").alias("banco_id")
        )
    )


def _append_link_version(
    names: DataFrame, pairs: DataFrame, banks: MaterializedResult, table: BatchTable
) -> None:
    pairs = materialize(pairs)
    matches = best_per_key(
        join_lookup(pairs, banks, ["name"]), ["probe"], "score", ["name"]
    )
    links = names.join(
        matches.select(col("probe").alias("clean_name"), "banco_id"),
        "clean_name",
        "left",
    )
    table.append(
        links, attached={"pairs": pairs, "searched": banks.table.select("name")}
    )


def relink_after_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored links after lookup table changes, and list the names whose link was added, removed or changed."""
    lookup, changes = read_lookup_and_changes(spark, data_dir)
    table = link_table(spark, new_scratch_path(spark, "links"))
    store_links(
        count_names(extract_reported_names(read_table(spark, data_dir, "complaints"))),
        lookup,
        table,
    )
    return update_links(apply_changes(lookup, changes), table)


CHANGED_LINKS_SQL = f"""
WITH updated AS ({UPDATED_LOOKUP_SQL})
SELECT clean_name, line_count, earlier.banco_id AS old_banco_id, later.banco_id AS new_banco_id
FROM {sql.NAME_COUNTS}
LEFT JOIN {sql.best_match_sql(sql.REPORTED_NAMES)} earlier ON earlier.probe = clean_name
LEFT JOIN {sql.best_match_sql(sql.REPORTED_NAMES, "updated")} later ON later.probe = clean_name
WHERE earlier.banco_id IS DISTINCT FROM later.banco_id"""
