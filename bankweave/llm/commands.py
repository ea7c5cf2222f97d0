"""Jobs that run the corpus operators on Parquet paths.

``docs`` needs ``doc_id`` and ``text`` columns, plus ``lang`` and ``source`` for the quality rules. Jobs that drop
documents or lines preserve all columns, so their output can be the ``docs`` of the next job. With ``explain``, they
report their findings instead of applying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankweave.llm import (
    decontamination,
    html_text,
    language_model,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)


def extract_text(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the main text of web pages."""
    return html_text.extract_main_text(spark.read.parquet(pages))


def filter_quality(spark: SparkSession, docs: str, explain: bool = False) -> DataFrame:
    """Drop short and repetitive documents, and the outliers of each language and source."""
    operator = quality.judge_quality if explain else quality.drop_low_quality
    return operator(spark.read.parquet(docs))


def dedup_lines(spark: SparkSession, docs: str, explain: bool = False) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    operator = (
        line_dedup.deduplicate_lines if explain else line_dedup.drop_repeated_blocks
    )
    return operator(spark.read.parquet(docs))


def dedup_documents(spark: SparkSession, docs: str, explain: bool = False) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    operator = (
        simhash.near_duplicate_groups if explain else simhash.drop_near_duplicates
    )
    return operator(spark.read.parquet(docs))


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, explain: bool = False
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    operator = (
        decontamination.find_contamination
        if explain
        else decontamination.drop_contaminated
    )
    return operator(spark.read.parquet(docs), spark.read.parquet(benchmark))


def pack(spark: SparkSession, docs: str, tokenizer: str) -> DataFrame:
    """Tokenize the documents with a byte-level BPE file and pack them into padded training sequences."""
    return packing.assemble_sequences(
        packing.pack_documents(spark.read.parquet(docs), tokenizer)
    )


def count_tokens(spark: SparkSession, docs: str, tokenizer: str) -> DataFrame:
    """Count each document's tokens with a SentencePiece model."""
    return token_counts.count_tokens(spark.read.parquet(docs), tokenizer)


def scan_secrets(spark: SparkSession, docs: str) -> DataFrame:
    """Locate the credentials in each document."""
    docs_df = spark.read.parquet(docs)
    return secret_scan.find_secrets(docs_df, secret_scan.train_secret_tagger(docs_df))


def score_toxicity(spark: SparkSession, docs: str, labels: str) -> DataFrame:
    """Train a toxicity model on the labelled documents, then score all documents."""
    docs_df = spark.read.parquet(docs)
    return toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, spark.read.parquet(labels))
    )


def train_language_model(spark: SparkSession, docs: str, model: str) -> str:
    """Train a trigram model and save it to a new directory shared by all executors."""
    trained_model = language_model.train_language_model(
        spark.read.parquet(docs), folder=model
    )
    return f"{trained_model.token_count} tokens, {trained_model.word_count} distinct"


def score_perplexity(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Score the perplexity of any corpus with a saved language model."""
    return language_model.score_documents(
        spark.read.parquet(docs), language_model.load_language_model(spark, model)
    )


COMMANDS = [
    extract_text,
    filter_quality,
    dedup_lines,
    dedup_documents,
    decontaminate,
    pack,
    count_tokens,
    scan_secrets,
    score_toxicity,
    train_language_model,
    score_perplexity,
]
