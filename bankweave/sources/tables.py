"""Schemas and readers for the ten input tables, each stored as one Parquet file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankweave.domain import BANKS_LAYOUT, COMPLAINTS_LAYOUT, EMPLOYERS_LAYOUT
from bankweave.layout import Layout


def string_columns_ddl(layout: Layout) -> str:
    return ", ".join(f"{name} string" for name in layout.names)


LOOKUP_SCHEMA = "banco_id bigint, banco_ds_nome string, banco_nr_cnpj bigint, banco_ds_segmento string"
QUEUE_SCHEMA = "message_id bigint, sent_at timestamp, message_body string"
TOPIC_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, produced_at timestamp, payload binary"
)

SCHEMAS = {
    "banks": f"line_id bigint, source_file string, {string_columns_ddl(BANKS_LAYOUT)}",
    "ratings_base": f"line_id bigint, {string_columns_ddl(EMPLOYERS_LAYOUT)}",
    "ratings_compare": f"line_id bigint, {string_columns_ddl(EMPLOYERS_LAYOUT)}",
    "complaints": f"line_id bigint, source_file string, received_at timestamp, {string_columns_ddl(COMPLAINTS_LAYOUT)}",
    "landing_files": "file_id bigint, folder string, file_name string, arrived_at timestamp, file_bytes binary",
    "queue_messages": QUEUE_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "bank_lookup": LOOKUP_SCHEMA,
    "lookup_changes": f"change_id bigint, changed_at timestamp, change_type string, {LOOKUP_SCHEMA}",
    "name_reviews": "pair_id bigint, reported_name string, registry_name string, same_bank int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both employer ratings extracts."""
    return read_table(spark, data_dir, "ratings_base").union(
        read_table(spark, data_dir, "ratings_compare")
    )
