"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage and the table directory. Stage output is
materialized as Parquet on the cluster's shared storage, so losing an executor recomputes at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bankweave.llm.decontamination import drop_contaminated
from bankweave.llm.line_dedup import drop_repeated_blocks
from bankweave.llm.packing import pack_documents
from bankweave.llm.quality import drop_low_quality
from bankweave.llm.queries import PACKING_TOKENIZER, read_corpus_table, tokenizer_path
from bankweave.llm.simhash import drop_near_duplicates
from bankweave.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, as well as outliers within their language and source."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_blocks(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of duplicate rows, exact duplicates and near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles. Null texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids as segments of sequences of up to 1,024 tokens. Null text yields only the EOS id."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Every stage except the last preserves all input columns, regardless of name. Empty input produces empty output.
    See each stage's underlying operator for how it handles null ids, ties and duplicate rows.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
