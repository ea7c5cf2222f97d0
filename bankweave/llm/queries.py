"""Queries that run each corpus operator, with its production parameters, on a directory of tables.

The directory contains ``documents`` and, for some queries, ``benchmark``, ``labels`` or ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from bankweave.llm.decontamination import find_contamination
from bankweave.llm.html_text import extract_main_text
from bankweave.llm.language_model import score_documents, train_language_model
from bankweave.llm.line_dedup import deduplicate_lines
from bankweave.llm.packing import pack_documents
from bankweave.llm.quality import COUNT_COLUMNS, judge_quality
from bankweave.llm.secret_scan import (
    LEARNED_KIND,
    PATTERNS,
    find_secrets,
    train_secret_tagger,
)
from bankweave.llm.simhash import near_duplicate_groups
from bankweave.llm.token_counts import count_tokens
from bankweave.llm.toxicity import score_toxicity, train_toxicity_model
from bankweave.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    quality_df = judge_quality(read_corpus_table(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
        "judged_by",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir)
    return find_secrets(docs, train_secret_tagger(docs)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != LEARNED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(LEARNED_KIND),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report which blocks were removed."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on the labels with one third held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
