"""Complaint history: the latest record for an institution and quarter supersedes the earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from bankweave import sql_terms as sql
from bankweave.domain import (
    COMPLAINTS_LAYOUT,
    FILE_KEY_COLUMNS,
    MEASURE_COLUMNS,
    clean_reported_name,
    is_published,
    year_quarter,
)
from bankweave.operators.fields import computed_once, split_rejects
from bankweave.operators.ranking import last_per_key
from bankweave.operators.running import with_previous_value
from bankweave.operators.skew import key_hash
from bankweave.sinks.batches import MergedTable
from bankweave.sources.tables import read_table
from bankweave.workspace import new_scratch_path

QUARTER_KEY = ["clean_name", "year_quarter"]
ARRIVAL_ORDER = ["received_at", "line_id"]

_METRIC_COLUMNS = ["cnpj_if", "indice", *MEASURE_COLUMNS]
_LATEST_SCHEMA = (
    "clean_name string, year_quarter string, line_id bigint, received_at timestamp, versions bigint, "
    + (
        ", ".join(
            f"{name} {COMPLAINTS_LAYOUT[name].notation.data_type}"
            for name in _METRIC_COLUMNS
        )
    )
)


def with_quarter_key(complaints: DataFrame) -> DataFrame:
    """Add ``clean_name`` and ``year_quarter`` to raw complaint records; either may be null."""
    keyed = complaints.withColumns(
        {"clean_name": clean_reported_name(), "year_quarter": year_quarter()}
    )
    return computed_once(keyed, QUARTER_KEY)


def get_latest_complaints(complaints: DataFrame) -> DataFrame:
    """Return the latest record for each institution and quarter, with typed columns."""
    latest = last_per_key(
        with_quarter_key(complaints).dropna(subset=QUARTER_KEY),
        QUARTER_KEY,
        ARRIVAL_ORDER,
    )
    return latest.select(*QUARTER_KEY, *ARRIVAL_ORDER, *COMPLAINTS_LAYOUT.all_typed())


def latest_metrics_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table that stores the latest metrics and a ``versions`` count per institution and quarter."""

    def merge_versions(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*ARRIVAL_ORDER, *_METRIC_COLUMNS)).alias("latest")
        # This is a sort-based aggregation; grouping by a hash of the key first speeds up the sort.
        grouped = df.groupBy(key_hash(QUARTER_KEY), *QUARTER_KEY)
        merged = grouped.agg(latest, F.sum("versions").alias("versions")).select(
            "*", "latest.*"
        )
        return merged.select(
            *QUARTER_KEY, "line_id", "received_at", "versions", *_METRIC_COLUMNS
        )

    return MergedTable(spark, path, _LATEST_SCHEMA, merge_versions)


def merge_complaint_files(complaints: DataFrame, table: MergedTable) -> None:
    """Upsert the records from files that the table has not processed yet.

    The list of processed files and the quarantined records with null keys are committed together with the metrics,
    so the merge is idempotent: a file is counted once even if it is submitted again.
    """
    new_complaints = table.changes.not_yet_in("files", complaints, FILE_KEY_COLUMNS)
    checks = {
        "no_name": col("clean_name").isNull(),
        "no_quarter": col("year_quarter").isNull(),
    }
    valid, rejected = split_rejects(with_quarter_key(new_complaints), checks)
    updates = valid.select(
        *QUARTER_KEY,
        *ARRIVAL_ORDER,
        lit(1).alias("versions"),
        *map(COMPLAINTS_LAYOUT.typed, _METRIC_COLUMNS),
    )
    table.merge(
        updates,
        attached={
            "files": new_complaints.select(FILE_KEY_COLUMNS).distinct(),
            "quarantine": rejected,
        },
    )


def find_restatements(complaints: DataFrame) -> DataFrame:
    """Return one row per record and measure whose typed value differs from the previous record with the same key."""
    measures = struct(
        "line_id",
        *(
            COMPLAINTS_LAYOUT.typed(name).cast("double").alias(name)
            for name in MEASURE_COLUMNS
        ),
    )
    keyed = with_quarter_key(complaints).dropna(subset=QUARTER_KEY)
    versions = keyed.select(*QUARTER_KEY, *ARRIVAL_ORDER, measures.alias("new"))
    old, new = col("old"), col("new")
    comparisons = (
        struct(
            lit(name).alias("measure_name"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in MEASURE_COLUMNS
    )
    return (
        with_previous_value(versions, QUARTER_KEY, ARRIVAL_ORDER, new, "old")
        .filter(old.isNotNull())
        .select(
            "line_id",
            *QUARTER_KEY,
            old["line_id"].alias("previous_line_id"),
            inline(array(*comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "line_id",
            "measure_name",
            *QUARTER_KEY,
            "previous_line_id",
            "old_value",
            "new_value",
        )
    )


def complaints_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published files into the latest metrics table, then upsert the resent files in a second run."""
    complaints = read_table(spark, data_dir, "complaints")
    table = latest_metrics_table(spark, new_scratch_path(spark, "latest-figures"))
    merge_complaint_files(complaints.filter(is_published()), table)
    merge_complaint_files(complaints, table)
    return table.read()


def complaint_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of every measure restated by a later complaint record."""
    return find_restatements(read_table(spark, data_dir, "complaints"))


LATEST_METRICS_SQL = f"""
SELECT clean_name, year_quarter, line_id, received_at, versions, {", ".join(_METRIC_COLUMNS)} FROM {sql.LATEST_COMPLAINTS}"""

RESTATEMENTS_SQL = f"""
SELECT line_id, measure_name, clean_name, year_quarter,
       lag(line_id) OVER w AS previous_line_id, lag(new_value) OVER w AS old_value, new_value
FROM (SELECT *, unnest({MEASURE_COLUMNS}) AS measure_name,
             unnest([{", ".join(sql.typed(COMPLAINTS_LAYOUT[name], data_type="double") for name in MEASURE_COLUMNS)}]) AS new_value
      FROM {sql.KEYED_COMPLAINTS} WHERE clean_name IS NOT NULL AND year_quarter IS NOT NULL)
WINDOW w AS (PARTITION BY clean_name, year_quarter, measure_name ORDER BY received_at, line_id)
QUALIFY previous_line_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
