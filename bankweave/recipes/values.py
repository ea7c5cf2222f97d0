"""Examples of the column functions for names, numbers, delimited lines, encodings and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, try_validate_utf8, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bankweave import sql_terms as sql
from bankweave.domain import (
    COMPLAINTS_LAYOUT,
    LOOKUP_COLUMNS,
    REGISTRY_MARKER,
    REPORTED_MARKER,
    clean_registry_name,
)
from bankweave.functions import encoding, json_records, lines, numbers, similarity, text
from bankweave.sources.tables import read_ratings, read_table
from bankweave.streaming.messages import POSITION_COLUMNS

# Matches an abbreviated legal suffix at the end of a company name.
LEGAL_SUFFIX_PATTERN = r" (S[./]A|LTDA)\.?\z"

_NAME_FIELD_INDEX = COMPLAINTS_LAYOUT.names.index("instituicao")


def unmarked_registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the conglomerate marker from the registry names and trim them."""
    name = text.strip_marker("nome", REGISTRY_MARKER).alias("nome_novo")
    return read_table(spark, data_dir, "banks").select("line_id", name)


def kind_of_reporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each complaint row as ``group`` or ``company`` based on the marker in its institution name."""
    reporter_type = text.if_contains(
        "instituicao", REPORTED_MARKER, lit("group"), lit("company")
    ).alias("reporter")
    return read_table(spark, data_dir, "complaints").select("line_id", reporter_type)


def names_without_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the legal suffix from the registry names."""
    name = text.remove_pattern("nome", LEGAL_SUFFIX_PATTERN).alias("short_name")
    return read_table(spark, data_dir, "banks").select("line_id", name)


def trimmed_reported_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the three trim modes to the institution name of every complaint row."""
    trimmed_cols = (
        text.trim_text("instituicao", mode).alias(f"{mode}_trimmed")
        for mode in text.TRIMMED_CODE_POINTS
    )
    return read_table(spark, data_dir, "complaints").select("line_id", *trimmed_cols)


def complaint_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten numeric complaint columns, each with its own number format."""
    parsed_cols = (
        numbers.parse_number(f.name, f.notation, on_error="null").alias(f.name)
        for f in COMPLAINTS_LAYOUT.numbers
    )
    return read_table(spark, data_dir, "complaints").select("line_id", *parsed_cols)


def queue_message_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the institution name from each queue message, or null if the message has too few fields."""
    name = lines.field_at("message_body", ";", _NAME_FIELD_INDEX).alias("instituicao")
    return read_table(spark, data_dir, "queue_messages").select("message_id", name)


def queue_lines_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each queue message as a pipe-separated line with its ID appended as the last field."""
    line = lines.join_fields(
        lines.split_fields("message_body", ";"), ["message_id"], "|"
    ).alias("line")
    return read_table(spark, data_dir, "queue_messages").select(line)


def unquoted_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each landing file as Latin-1, explode it into lines and remove comma-CSV quoting."""
    line = explode(
        lines.split_lines(encoding.decode_text("file_bytes", encoding.LATIN_1))
    ).alias("line")
    lines_df = read_table(spark, data_dir, "landing_files").select("file_id", line)
    return lines_df.withColumn("line", lines.unquote_line("line"))


def latin1_files_as_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the landing files from Latin-1 to UTF-8, leaving files that are already valid UTF-8 unchanged."""
    transcoded = encoding.transcode("file_bytes", encoding.LATIN_1)
    utf8_bytes = (
        when(encoding.is_utf8("file_bytes"), col("file_bytes"))
        .otherwise(transcoded)
        .alias("file_bytes")
    )
    return read_table(spark, data_dir, "landing_files").select("file_id", utf8_bytes)


def banks_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each trusted bank as a flat JSON object."""
    payload = json_records.to_json_record(*LOOKUP_COLUMNS).alias("payload")
    return read_table(spark, data_dir, "bank_lookup").select("banco_id", payload)


def topic_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the institution name and complaint total from each topic message. The total is read only if it is a JSON number."""
    field_types = {"instituicao": StringType(), "qtd_total": DoubleType()}
    schema = StructType(
        [
            StructField(COMPLAINTS_LAYOUT[name].header, data_type)
            for name, data_type in field_types.items()
        ]
    )
    parsed_cols = json_records.from_json_record(
        try_validate_utf8(col("payload").cast("string")), schema
    )
    return (
        read_table(spark, data_dir, "topic_messages")
        .select(*POSITION_COLUMNS, *parsed_cols)
        .toDF(*POSITION_COLUMNS, *field_types)
    )


def brand_name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity between each employer name and its associated registry name."""
    score = similarity.indel_ratio("employer_name", clean_registry_name()).alias(
        "score"
    )
    return read_ratings(spark, data_dir).select("employer_name", "nome", score)


NAMES_WITHOUT_MARKER_SQL = f"""
SELECT line_id, {sql.trim_sql(sql.unmarked("nome", REGISTRY_MARKER), "control")} AS nome_novo FROM banks"""

REPORTER_TYPE_SQL = f"""
SELECT line_id,
       CASE contains(instituicao, '{REPORTED_MARKER}') WHEN true THEN 'group' WHEN false THEN 'company' END AS reporter
FROM complaints"""

SHORT_NAMES_SQL = f"SELECT line_id, regexp_replace(nome, '{LEGAL_SUFFIX_PATTERN}', '', 'g') AS short_name FROM banks"

TRIMMED_NAMES_SQL = f"""
SELECT line_id, {", ".join(f"{sql.trim_sql('instituicao', m)} AS {m}_trimmed" for m in text.TRIMMED_CODE_POINTS)}
FROM complaints"""

COMPLAINT_NUMBERS_SQL = (
    f"SELECT line_id, {sql.all_typed(COMPLAINTS_LAYOUT.numbers)} FROM complaints"
)

MESSAGE_NAMES_SQL = "SELECT message_id, string_split(message_body, ';')[6] AS instituicao FROM queue_messages"

LINES_WITH_ID_SQL = "SELECT replace(message_body, ';', '|') || '|' || message_id AS line FROM queue_messages"

BRAND_SIMILARITY_SQL = f"""
SELECT employer_name, nome, {sql.score("employer_name", "clean_name")} AS score
FROM (SELECT *, {sql.clean_registry_name()} AS clean_name FROM {sql.ALL_RATINGS})"""
