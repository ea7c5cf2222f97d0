"""Enrich topic messages from an arbitrary lookup table, where only the name column is known in advance.

Neither side has a fixed schema, so a merged message is an array of named fields: all of the message's JSON fields,
followed by the columns the lookup table had when the micro-batch was processed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    get,
    lit,
    struct,
    transform,
    when,
)

from bankweave.domain import BANKS_LAYOUT, MATCH_THRESHOLD, REGISTRY_MARKER
from bankweave.functions.columns import column
from bankweave.functions.json_records import FIELDS_TYPE, extract_json_fields
from bankweave.functions.text import remove_marker
from bankweave.operators.fuzzy import fuzzy_join
from bankweave.operators.joins import MATCH
from bankweave.sinks.batches import BatchTable, attached_table_path
from bankweave.sinks.files import append_named_fields
from bankweave.sources.tables import read_table
from bankweave.streaming.consumers import enrich_stream
from bankweave.streaming.messages import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    parse_topic_complaints,
)
from bankweave.streaming.replay import stream_archived_topic
from bankweave.streaming.topic_job import lookup_loader, split_unusable
from bankweave.workspace import materialize, new_scratch_path

_MERGED_SCHEMA = f"{POSITION_SCHEMA}, merged_fields {FIELDS_TYPE}"


def merge_fields(fields: Column, row: Column, column_names: Sequence[str]) -> Column:
    """Merge the given columns of the struct ``row`` into ``fields`` as strings.

    A column overwrites the field with exactly the same name in place, even if its value is null. The remaining
    columns are appended in order.
    """
    row_fields = array(
        *(
            struct(lit(name), row[name].cast("string").alias("value"))
            for name in column_names
        )
    ).cast(FIELDS_TYPE)

    def overwrite_field(field: Column) -> Column:
        position = array_position(lit(list(column_names)), field["field_name"]).cast(
            "int"
        )
        return when(position > 0, get(row_fields, position - 1)).otherwise(field)

    new_fields = F.filter(
        row_fields,
        lambda field: ~array_contains(fields["field_name"], field["field_name"]),
    )
    return concat(transform(fields, overwrite_field), new_fields)


def enrich_from_any_lookup(
    messages: DataFrame,
    load_lookup: Callable[[], DataFrame],
    name_column: str,
    root: str,
    trigger_interval: str | None = None,
) -> BatchTable:
    """Merge each matched message with its lookup row and append it to the ``enriched`` CSV output under ``root``.

    The lookup's rows and schema are reloaded for each batch. Ties between rows with the same name are broken by
    sorting on all columns, ascending with nulls last. Each batch is committed with its ``rejects`` and ``merged`` tables.
    """
    output = BatchTable(messages.sparkSession, f"{root}/enriched", _MERGED_SCHEMA)

    def match_batch(batch_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        tie_breakers = [column(name).asc_nulls_last() for name in lookup_df.columns]
        return fuzzy_join(
            batch_df,
            lookup_df,
            "clean_name",
            name_column,
            tie_breakers,
            MATCH_THRESHOLD,
            "left",
        )

    def write_batch(joined_df: DataFrame, batch_id: int) -> None:
        matched_df, rejected_df = split_unusable(joined_df)
        fields = merge_fields(
            col("members"), col(MATCH), joined_df.schema[MATCH].dataType.names
        )
        # The extracted fields are much larger than the payload, so compute them last and only store them compressed.
        extracted_df = matched_df.withColumn("members", extract_json_fields("payload"))

        def write_files(staging_path: str) -> None:
            merged_df = materialize(
                extracted_df.select(*POSITION_COLUMNS, fields.alias("merged_fields")),
                attached_table_path(staging_path, "merged"),
            )
            append_named_fields(
                merged_df, "merged_fields", staging_path, POSITION_COLUMNS
            )

        output.commit(write_files, batch_id, {"rejects": rejected_df})

    enrich_stream(
        parse_topic_complaints(messages),
        load_lookup,
        match_batch,
        write_batch,
        f"{root}/checkpoint",
        trigger_interval,
    )
    return output


def read_merged_messages(output: BatchTable) -> DataFrame:
    """Read the topic position and ``merged_fields`` of every message in the output."""
    return output.read_attached("merged", _MERGED_SCHEMA)


def stream_enrich_any_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the topic from the bank lookup table and from the registry, keeping all message fields and lookup columns."""

    def load_registry() -> DataFrame:
        banks = read_table(spark, data_dir, "banks").select(BANKS_LAYOUT.names)
        return banks.withColumn("nome", remove_marker("nome", REGISTRY_MARKER))

    def run_enrichment(
        table_name: str, load_lookup: Callable[[], DataFrame], name_column: str
    ) -> DataFrame:
        root = new_scratch_path(spark, "any-lookup")
        output = enrich_from_any_lookup(
            stream_archived_topic(spark, data_dir), load_lookup, name_column, root
        )
        return read_merged_messages(output).select(
            lit(table_name).alias("lookup_table"), "*"
        )

    lookup_enriched_df = run_enrichment(
        "bank_lookup", lookup_loader(spark, data_dir), "banco_ds_nome"
    )
    return lookup_enriched_df.union(run_enrichment("banks", load_registry, "nome"))
