"""Entry points for scheduled jobs. Each takes input and output locations and is exposed as a CLI subcommand.

A table location is a Parquet path, or ``jdbc:<url>#<table>`` for a database table. A channel location is a directory or
``kafka://host:port/topic``. ``data`` is a directory containing the tables in ``bankweave.sources.tables``. A job stores
its checkpoints and tables under ``output``, so rerunning it with the same ``output`` resumes it. ``batch`` limits the
number of files (for a directory channel) or messages (for a topic) that a consumer reads per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from bankweave.catalog import discover_queries
from bankweave.database import resolve_jdbc_table
from bankweave.domain import COMPLAINTS_LAYOUT
from bankweave.functions.numbers import NUMBER_FORMATS
from bankweave.learning import name_matcher
from bankweave.operators.fields import ColumnFormula
from bankweave.plans import (
    complaint_history,
    delivery,
    exports,
    file_loads,
    landing,
    quality,
    relinking,
    wide,
)
from bankweave.plans.lookup import as_changes, bank_versions, live_banks, stored_lookup
from bankweave.plans.names import count_names, extract_reported_names
from bankweave.sinks.files import write_table
from bankweave.sinks.jdbc import write_jdbc
from bankweave.sources.jdbc import snapshot_jdbc
from bankweave.sources.tables import SCHEMAS, read_ratings, read_table
from bankweave.streaming import (
    any_lookup,
    backlog,
    consolidation,
    cross_channel,
    lookup_updates,
    monitoring,
    queue_job,
    queue_tables,
    topic_job,
)
from bankweave.streaming.channels import QUEUE, TOPIC, open_channel

COMMANDS: list[Callable] = []


def command(job: Callable) -> Callable:
    COMMANDS.append(job)
    return job


@command
def run(spark: SparkSession, query: str, data: str) -> DataFrame:
    """Run one of the listed queries."""
    queries = discover_queries()
    if query not in queries:
        raise SystemExit(f"there is no query {query}; 'bankweave list' names them all")
    return queries[query](spark, data)


@command
def load_banks(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder of registry files into the trusted layer."""
    file_loads.load_banks(spark, folder, output)


@command
def load_employers(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder of employer extracts into the trusted layer."""
    file_loads.load_employers(spark, folder, output)


@command
def load_legacy_complaints(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> None:
    """Load a folder of Windows-1252 complaint files into a typed table."""
    file_loads.load_legacy_complaints(spark, folder, output, strict)


@command
def load_quoted_complaints(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder of quoted complaint files in strict mode."""
    file_loads.load_quoted_complaints(spark, folder, output)


@command
def convert_files(spark: SparkSession, archive: str, output: str) -> None:
    """Write a UTF-8 copy of every file in the archive table, with its folder and name."""
    write_table(
        landing.convert_to_utf8(_read_table(spark, archive, "landing_files")), output
    )


@command
def validate(spark: SparkSession, complaints: str, output: str) -> None:
    """Split the complaints into accepted and quarantined rows."""
    quality.validate_complaints(_read_table(spark, complaints, "complaints"), output)


@command
def evaluate(
    spark: SparkSession, complaints: str, output: str, formulas: list[str]
) -> None:
    """Evaluate formulas, each written as 'name type = expression', on the complaints."""
    complaints_df = _read_table(spark, complaints, "complaints")
    write_table(
        quality.evaluate_formulas(
            complaints_df, [ColumnFormula.from_text(text) for text in formulas]
        ),
        output,
    )


@command
def deliver(
    spark: SparkSession,
    raw: str,
    output: str,
    multiline: bool = False,
    lenient: bool = False,
) -> None:
    """Build the trusted and delivery layers from raw folders named banks, employers and complaints."""
    delivery.build_delivery(
        spark, delivery.get_raw_folder_paths(raw), output, multiline, lenient
    )


@command
def refresh_delivery(spark: SparkSession, data: str, output: str) -> None:
    """Incrementally load new complaint files into the delivery table."""
    banks_df = read_table(spark, data, "banks")
    complaints_df = read_table(spark, data, "complaints")
    delivery.refresh_delivery(
        banks_df,
        read_ratings(spark, data),
        complaints_df,
        delivery.delivery_table(spark, output),
    )


@command
def wide_report(
    spark: SparkSession,
    banks: str,
    base: str,
    compare: str,
    complaints: str,
    output: str,
    table: str | None = None,
    notations: list[str] | None = None,
) -> None:
    """Build the wide report and its JSON export from delimited files, and append it to a database table if given.

    Each notation, written as 'file field count|comma|point', overrides a field's number format in one complaint file.
    """
    layouts = {}
    for file_name, field, format_name in map(str.split, notations or ()):
        layouts[file_name] = layouts.get(file_name, COMPLAINTS_LAYOUT).with_notation(
            field, NUMBER_FORMATS[format_name]
        )
    inputs = wide.read_inputs_from_files(
        spark, banks, base, compare, complaints, layouts
    )
    report_df = wide.build_wide_report(inputs, output)
    if table:
        write_jdbc(report_df, *resolve_jdbc_table(spark, table))


@command
def widen_quarters(spark: SparkSession, data: str, strict: bool = False) -> DataFrame:
    """Pivot the published quarters into columns; in strict mode, fail on duplicate names within a file."""
    complaints = wide.read_inputs_from_tables(spark, data).complaints
    return wide.pivot_quarters(complaints, "error" if strict else "multiply")


@command
def export_rated_banks(spark: SparkSession, data: str, output: str) -> None:
    """Export the registry with its reconciled employer ratings as JSON documents."""
    wide.export_rated_banks(spark, data, output)


@command
def export_complaints(spark: SparkSession, complaints: str, output: str) -> None:
    """Export the complaints as CSV files."""
    exports.export_complaints(_read_table(spark, complaints, "complaints"), output)


@command
def export_registry(spark: SparkSession, banks: str, output: str) -> None:
    """Export the cleaned registry as Parquet, CSV and JSON."""
    exports.export_registry(_read_table(spark, banks, "banks"), output)


@command
def export_profiles(spark: SparkSession, data: str, output: str) -> None:
    """Export one nested JSON document per bank."""
    exports.export_profiles(spark, data, output)


@command
def merge_complaints(spark: SparkSession, complaints: str, output: str) -> DataFrame:
    """Merge new complaint files into the latest metrics table."""
    table = complaint_history.latest_metrics_table(spark, output)
    complaint_history.merge_complaint_files(
        _read_table(spark, complaints, "complaints"), table
    )
    return table.read()


@command
def load_database(spark: SparkSession, rows: str, table: str) -> None:
    """Append a Parquet table to a database table."""
    write_jdbc(spark.read.parquet(rows), *resolve_jdbc_table(spark, table))


@command
def apply_changes(
    spark: SparkSession, changes: str, output: str, lookup: str | None = None
) -> DataFrame:
    """Merge a change feed into the stored bank table. Pass a lookup table to seed it on the first run."""
    table = stored_lookup(spark, output)
    if lookup:
        table.merge(as_changes(_read_table(spark, lookup, "bank_lookup")))
    table.merge(_read_table(spark, changes, "lookup_changes"))
    return live_banks(table.read())


@command
def store_links(spark: SparkSession, complaints: str, lookup: str, output: str) -> None:
    """Recompute and store all links from reported names to banks."""
    name_counts_df = count_names(
        extract_reported_names(_read_table(spark, complaints, "complaints"))
    )
    relinking.store_links(
        name_counts_df,
        _read_table(spark, lookup, "bank_lookup"),
        relinking.link_table(spark, output),
    )


@command
def update_links(spark: SparkSession, lookup: str, output: str) -> DataFrame:
    """Update the stored links after the bank table changes, and return the links that changed."""
    return relinking.update_links(
        _read_table(spark, lookup, "bank_lookup"), relinking.link_table(spark, output)
    )


@command
def train_matcher(spark: SparkSession, reviews: str, model: str, output: str) -> None:
    """Train and save the name matcher, and score the given pairs."""
    write_table(
        name_matcher.train_matcher(_read_table(spark, reviews, "name_reviews"), model),
        output,
    )


@command
def score_pairs(spark: SparkSession, pairs: str, model: str, output: str) -> None:
    """Score new pairs of names with a saved matcher."""
    write_table(name_matcher.score_pairs(spark.read.parquet(pairs), model), output)


@command
def publish_inbox(
    spark: SparkSession, inbox: str, queue: str, output: str, follow: str | None = None
) -> None:
    """Publish each line of each new file to the queue."""
    queue_job.publish_inbox(spark, inbox, open_channel(queue, QUEUE), output, follow)


@command
def drain_queue(
    spark: SparkSession, queue: str, banks: str, output: str, batch: int | None = None
) -> str:
    """Drain the queue into the enriched snapshot."""
    message_count = queue_job.drain_to_snapshot(
        _subscribe_to_queue(spark, queue, batch),
        _make_lookup_loader(spark, banks, "banks"),
        output,
    )
    return f"{message_count} messages received"


@command
def catch_up(
    spark: SparkSession, queue: str, banks: str, output: str, limit: int
) -> DataFrame:
    """Link the entire queue backlog to the registry, at most 'limit' deliveries per batch, and return batch statistics."""
    links = backlog.process_backlog(
        _subscribe_to_queue(spark, queue, None),
        _make_lookup_loader(spark, banks, "banks"),
        limit,
        output,
    )
    return backlog.read_batch_stats(links).orderBy("batch_number")


@command
def land_queue(
    spark: SparkSession,
    queue: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> None:
    """Append every queue message to a table exactly once."""
    queue_tables.land_once(_subscribe_to_queue(spark, queue, batch), output, follow)


@command
def latest_figures(
    spark: SparkSession,
    queue: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Upsert the latest quarterly metrics from the queue."""
    return queue_tables.keep_latest_figures(
        _subscribe_to_queue(spark, queue, batch), output, follow
    ).read()


@command
def frequent_senders(
    spark: SparkSession,
    queue: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Track the most frequent names in the queue."""
    return monitoring.track_frequent_senders(
        _subscribe_to_queue(spark, queue, batch), output, follow
    )


@command
def publish_records(
    spark: SparkSession, folder: str, topic: str, output: str
) -> DataFrame:
    """Publish each record in a folder of CSV files to the topic as JSON."""
    return topic_job.publish_records(spark, folder, open_channel(topic, TOPIC), output)


@command
def enrich_topic(
    spark: SparkSession,
    topic: str,
    lookup: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> None:
    """Join topic messages to the bank lookup table and append them to a CSV output."""
    load_lookup = _make_lookup_loader(spark, lookup)
    topic_job.enrich_topic(
        _subscribe_to_topic(spark, topic, batch),
        load_lookup,
        output,
        follow,
        load_lookup().schema,
    )


@command
def enrich_from_table(
    spark: SparkSession,
    topic: str,
    lookup: str,
    column: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
    key: str | None = None,
) -> None:
    """Join topic messages to any lookup table on its name column 'column', keeping all fields from both sides.

    If 'key' is given, a database table is read in parallel, range-partitioned on that integer column.
    """

    def load_lookup() -> DataFrame:
        if lookup.startswith("jdbc:"):
            return snapshot_jdbc(
                spark, *resolve_jdbc_table(spark, lookup), split_by=key
            )
        return spark.read.parquet(lookup)

    any_lookup.enrich_from_any_lookup(
        _subscribe_to_topic(spark, topic, batch), load_lookup, column, output, follow
    )


@command
def keep_rejects(
    spark: SparkSession,
    topic: str,
    lookup: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> None:
    """Store the topic messages that enrichment skips, with the rejection reason."""
    topic_job.keep_rejects(
        _subscribe_to_topic(spark, topic, batch),
        _make_lookup_loader(spark, lookup),
        output,
        follow,
    )


@command
def enrich_as_of(
    spark: SparkSession,
    topic: str,
    lookup: str,
    changes: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> None:
    """Enrich each message with the bank version that was valid at its event time."""

    def load_versions() -> DataFrame:
        return bank_versions(
            _read_table(spark, lookup, "bank_lookup"),
            _read_table(spark, changes, "lookup_changes"),
        )

    lookup_updates.enrich_as_of(
        _subscribe_to_topic(spark, topic, batch), load_versions, output, follow
    )


@command
def park_unmatched(
    spark: SparkSession,
    topic: str,
    lookup: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> None:
    """Store topic messages whose name matches no bank, for later replay."""
    lookup_updates.UnmatchedMessageStore(spark, output).park(
        _subscribe_to_topic(spark, topic, batch),
        _make_lookup_loader(spark, lookup),
        follow,
    )


@command
def replay_parked(spark: SparkSession, lookup: str, output: str) -> None:
    """Replay the stored unmatched messages against the lookup table."""
    lookup_updates.UnmatchedMessageStore(spark, output).replay(
        _read_table(spark, lookup, "bank_lookup")
    )


@command
def match_rate(
    spark: SparkSession,
    topic: str,
    lookup: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Count total and matched topic messages per hour."""
    rates_df = monitoring.count_hourly_matches(
        _subscribe_to_topic(spark, topic, batch),
        _make_lookup_loader(spark, lookup),
        output,
        follow,
    )
    return rates_df.orderBy(desc("hour_start"))


@command
def topic_progress(
    spark: SparkSession,
    topic: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Track consumer progress for each topic partition."""
    return monitoring.track_progress(
        _subscribe_to_topic(spark, topic, batch), output, follow
    )


@command
def flag_repeats(
    spark: SparkSession,
    topic: str,
    queue: str,
    output: str,
    follow: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Flag topic reports that duplicate a queue report received up to one day earlier."""
    return cross_channel.flag_repeats(
        _subscribe_to_topic(spark, topic, batch),
        _subscribe_to_queue(spark, queue, batch),
        output,
        follow,
    ).read()


@command
def consolidate(
    spark: SparkSession,
    complaints: str,
    queue: str,
    topic: str,
    lookup: str,
    output: str,
) -> DataFrame:
    """Consolidate the complaint table and the stored queue and topic messages per bank and quarter."""
    sources = {
        "complaints": complaints,
        "queue_messages": queue,
        "topic_messages": topic,
    }
    reports_df = consolidation.union_channel_reports(
        *(_read_table(spark, location, kind) for kind, location in sources.items())
    )
    return consolidation.consolidate_channels(
        reports_df, _read_table(spark, lookup, "bank_lookup"), output
    )


def _read_table(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. JDBC reads are partitioned on the first column, which is always an integer."""
    if location.startswith("jdbc:"):
        return snapshot_jdbc(
            spark,
            *resolve_jdbc_table(spark, location),
            split_by=SCHEMAS[kind].split()[0],
        )
    return spark.read.schema(SCHEMAS[kind]).parquet(location)


def _make_lookup_loader(
    spark: SparkSession, location: str, kind: str = "bank_lookup"
) -> Callable[[], DataFrame]:
    """Return a function that loads the table without enforcing a schema."""
    return (
        partial(_read_table, spark, location, kind)
        if location.startswith("jdbc:")
        else lambda: spark.read.parquet(location)
    )


def _subscribe_to_queue(
    spark: SparkSession, location: str, batch: int | None
) -> DataFrame:
    return open_channel(location, QUEUE, batch).subscribe(spark)


def _subscribe_to_topic(
    spark: SparkSession, location: str, batch: int | None
) -> DataFrame:
    return open_channel(location, TOPIC, batch).subscribe(spark)
