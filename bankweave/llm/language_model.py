"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on the full corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. No n-grams are pruned.

Spark counts the words first, then the highest-order n-grams. Each lower order is derived in one shuffle, from the
continuation counts of the suffixes and the repeated-follower statistics of the contexts of the order above. The task
that aggregates a shard writes it as a sorted hash array. Scoring memory-maps those arrays, which avoids both shuffling
the texts and broadcasting the model.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from math import ceil, isqrt, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from bankweave import storage
from bankweave.llm.arrays import combine, segment_sums
from bankweave.llm.hash_arrays import ShardedHashTable, HashTableReader
from bankweave.llm.ngram_counts import (
    PACKED_COUNTS_DDL,
    NgramCounts,
    merge_packed_counts,
    aggregate_counts,
    pack_counts,
)
from bankweave.llm.tasks import (
    WorkerCache,
    apply_text_udf,
    rebatch_by_text_bytes,
    struct_array,
    to_valid_text,
)
from bankweave.llm.texts import WORD_BYTES, TextBatch
from bankweave.session import session_settings
from bankweave.workspace import new_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST_FILE = "model.json"
_UNKNOWN_ID, _BEGIN_ID, _FIRST_WORD_ID = range(3)
_END_TOKEN_HASH = 0
# A lower-order entry stores its continuation count and four context statistics: the sum of its followers' counts and
# the number of followers with a count of 1, 2 and 3+.
_LOWER_ORDER_WIDTH = 5
_LEAST_SHARD_BYTES = 4 << 20
_MOST_SHARD_BYTES = 32 << 20
# Without this, Spark keeps the word-count shuffle files on disk during the much larger n-gram shuffles.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NgramModel:
    """Hash table locations and corpus-level statistics. Per-order fields are in ascending order, unigrams first."""

    vocabulary: ShardedHashTable
    tables: tuple[ShardedHashTable, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, int, int, int]
    token_count: int
    word_count: int
    slice_bytes: int


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int | None = None,
) -> NgramModel:
    """Train a model on the ``text`` of every row, including duplicates, and write it to a new ``folder``.

    All executors must have access to ``folder``. A null or empty text counts as one end token. Empty input produces a
    model with only the unknown word. ``shard_bytes`` is the amount of text per counting batch and per shard. Its default
    grows with the square root of the corpus size, so that the partial counts shuffled from each batch to each shard do
    not become too small. It does not affect scores.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(to_valid_text("text").alias("text"))
    folder = folder or new_scratch_path(spark, "language-model")
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    text_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    shard_bytes = shard_bytes or min(
        max(isqrt(2048 * text_bytes), _LEAST_SHARD_BYTES), _MOST_SHARD_BYTES
    )

    def create_table(name: str, width: int) -> ShardedHashTable:
        shard_bits = max(0, ceil(log2(text_bytes / shard_bytes)))
        return ShardedHashTable(
            storage.make_folder(spark, f"{folder}/{name}"), shard_bits, width
        )

    def count_ngrams(
        extract_ngrams: Callable[[pa.Array], list[np.ndarray]], target: ShardedHashTable
    ) -> DataFrame:
        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches, shard_bytes):
                words = extract_ngrams(batch["text"])
                yield pack_counts(
                    aggregate_counts(words, [np.ones(len(words[0]), np.uint8)]), target
                )

        return texts_df.mapInArrow(count_partition, PACKED_COUNTS_DDL)

    vocabulary = create_table("words", 2)
    words_by_shard = _group_by_shard(
        count_ngrams(lambda batch: _hash_tokens(batch)[:1], vocabulary), vocabulary
    )
    totals_df = words_by_shard.applyInArrow(
        lambda shard: _write_vocabulary_shard(shard, vocabulary),
        "tokens long, words long",
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        token_count, word_count = totals_df.agg(F.sum("tokens"), F.sum("words")).first()

    tables = [
        create_table(f"order-{n}", 1 if n == order else _LOWER_ORDER_WIDTH)
        for n in range(1, order + 1)
    ]
    reader = WorkerCache(spark, HashTableReader)
    packed_counts_df = count_ngrams(
        lambda batch: _Ngrams(reader.get(), vocabulary, batch, order).words, tables[-1]
    )
    for n in range(order, 0, -1):
        packed_counts_df = _write_ngram_order(packed_counts_df, tables[:n])
    summary_rows = sorted(
        packed_counts_df.groupBy("shard")
        .applyInArrow(_merge_summaries, PACKED_COUNTS_DDL)
        .collect(),
        reverse=True,
    )
    summaries = [np.frombuffer(row.planes, np.int64).tolist() for row in summary_rows]

    total, num_entries, num_singletons, num_doubletons, *_ = summaries[0]
    discounts = tuple(_estimate_discounts(*summary[2:]) for summary in summaries)
    empty_context = (
        total,
        num_singletons,
        num_doubletons,
        num_entries - num_singletons - num_doubletons,
    )
    model = NgramModel(
        vocabulary,
        tuple(tables),
        discounts,
        empty_context,
        token_count,
        word_count,
        shard_bytes,
    )
    filesystem, manifest_path = storage.resolve_executor_path(
        storage.qualified_uri(spark, f"{folder}/{_MANIFEST_FILE}")
    )
    with filesystem.open_output_stream(manifest_path) as file:
        file.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model trained in or copied to ``folder``. Fails if training did not finish, as there is no manifest."""
    filesystem, manifest_path = storage.resolve_executor_path(
        storage.qualified_uri(spark, f"{folder}/{_MANIFEST_FILE}")
    )
    with filesystem.open_input_stream(manifest_path) as file:
        manifest = json.loads(file.read())

    def resolve_table(location: str, shard_bits: int, width: int) -> ShardedHashTable:
        name = location.rstrip("/").rpartition("/")[2]
        return ShardedHashTable(
            storage.qualified_uri(spark, f"{folder}/{name}"), shard_bits, width
        )

    return NgramModel(
        vocabulary=resolve_table(*manifest.pop("vocabulary")),
        tables=tuple(resolve_table(*entry) for entry in manifest.pop("tables")),
        discounts=tuple(map(tuple, manifest.pop("discounts"))),
        empty_context=tuple(manifest.pop("empty_context")),
        **manifest,
    )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text, with all out-of-vocabulary words mapped to one unknown word.
    ``unigram_score`` is the same under a unigram model with add-one smoothing. A null or empty text counts as one end
    token. Null ids and duplicate rows are passed through, other columns are ignored, and empty input produces empty
    output.
    """
    reader = WorkerCache(docs.sparkSession, HashTableReader)
    return_type = (
        "struct<n_tokens: long, n_known: long, unigram_score: double, score: double>"
    )
    scores = apply_text_udf(
        lambda texts: _score_texts(reader.get(), model, texts),
        return_type,
        "text",
        slice_bytes=model.slice_bytes,
    )
    scored_df = docs.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def _hash_tokens(texts: pa.Array) -> list[np.ndarray]:
    """Return the token hashes and the offsets that delimit each text's tokens."""
    batch = TextBatch(pc.ascii_lower(texts))
    words = batch.runs(WORD_BYTES)
    return [
        np.insert(batch.hashes(words), words.bounds[1:], _END_TOKEN_HASH),
        words.bounds + np.arange(len(words.bounds)),
    ]


class _Ngrams:
    """Each token's training ``frequency`` and the n-gram ending at that token, stored column-wise in ``words``."""

    def __init__(
        self,
        reader: HashTableReader,
        vocabulary: ShardedHashTable,
        texts: pa.Array,
        order: int,
    ):
        hashes, self.bounds = _hash_tokens(texts)
        ids, self.frequency = reader.lookup(vocabulary, combine([hashes]))
        self.words = [ids.astype(np.uint64)]
        for _ in range(order - 1):
            self.words.insert(0, self.previous(self.words[0], _BEGIN_ID))

    def previous(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted


def _group_by_shard(
    packed_counts_df: DataFrame, table: ShardedHashTable
) -> GroupedData:
    all_shards_df = packed_counts_df.sparkSession.range(
        1 << table.shard_bits, numPartitions=1
    ).selectExpr("id", "0L", "NULL", "NULL")
    return packed_counts_df.union(all_shards_df).groupBy("shard")


def _write_vocabulary_shard(
    packed_counts: pa.Table, vocabulary: ShardedHashTable
) -> pa.Table:
    """Write one vocabulary shard and return its token and word counts.

    Word ids are derived from the frequency rank within the shard, so frequent words get small ids without a global sort.
    """
    shard = packed_counts["shard"][0].as_py()
    words = merge_packed_counts(packed_counts, 1, 1)
    (frequencies,) = words.tallies
    ranks = np.argsort(np.argsort(~frequencies, kind="stable")).astype(np.uint64)
    ids = _FIRST_WORD_ID + (ranks << vocabulary.shard_bits | shard)
    vocabulary.write_shard(shard, words.hashes, np.stack([ids, frequencies]))
    return pa.table({"tokens": [int(frequencies.sum())], "words": [len(frequencies)]})


def _write_ngram_order(
    packed_counts_df: DataFrame, tables: list[ShardedHashTable]
) -> DataFrame:
    """Write the last table in ``tables`` and return the packed counts for the next lower order.

    Each shard's summary is emitted with shard id ``-n``, so the next step merges all summaries of order ``n``.
    """
    return _group_by_shard(packed_counts_df, tables[-1]).applyInArrow(
        lambda shard: _write_ngram_shard(shard, tables), PACKED_COUNTS_DDL
    )


def _write_ngram_shard(
    packed_counts: pa.Table, tables: list[ShardedHashTable]
) -> pa.Table:
    shard = packed_counts["shard"][0].as_py()
    n = len(tables)
    if shard < 0:
        return _merge_summaries(packed_counts)
    ngrams = merge_packed_counts(packed_counts, n, tables[-1].width)
    entries = np.stack(ngrams.tallies)
    outgoing_counts = entries[0]
    if len(entries) == _LOWER_ORDER_WIDTH:
        entries[2] = entries[1] - entries[2]
        outgoing_counts = entries[2:].sum(axis=0)
    tables[-1].write_shard(shard, ngrams.hashes, entries)

    # Entries ending in the begin marker occur only as contexts, so exclude them.
    is_observed = entries[0] > 0
    counts = entries[0, is_observed]
    words = [column[is_observed] for column in ngrams.words]
    outputs = [
        _encode_summary(
            -n,
            [
                counts.sum(),
                len(counts),
                *((counts == count).sum() for count in range(1, 5)),
            ],
        )
    ]
    if n > 1:
        partial_counts = _lower_order_counts(
            words, counts, outgoing_counts[is_observed]
        )
        outputs += [
            pa.Table.from_batches([pack_counts(part, tables[-2])])
            for part in partial_counts
        ]
    return pa.concat_tables(outputs)


def _lower_order_counts(
    words: list[np.ndarray], counts: np.ndarray, outgoing_counts: np.ndarray
) -> Iterator[NgramCounts]:
    """Yield the partial counts that these n-grams contribute to the next lower order.

    Every transition into a suffix has a matching transition out of it, so the suffix's context total is the sum of
    ``outgoing_counts``: raw counts at the highest order, and distinct follower counts below it. The only exceptions are
    the start of a text, which has no incoming transition, and the end, which is never looked up as a context. Singleton
    n-grams, which are the majority, therefore need not be shuffled to their context. The context receives the sum of its
    repeated followers' counts instead, and subtracting that from its total gives the number of singletons.
    """
    suffixes = aggregate_counts(words[1:], [counts > 0, outgoing_counts])
    yield suffixes._replace(
        tallies=suffixes.tallies
        + [np.zeros_like(suffixes.hashes)] * (_LOWER_ORDER_WIDTH - 2)
    )
    updates_context = (words[-2] == _BEGIN_ID) | (counts > 1)
    context_words = [column[updates_context] for column in words[:-1]]
    counts = counts[updates_context]
    contexts = aggregate_counts(
        context_words,
        [
            counts * (context_words[-1] == _BEGIN_ID),
            counts * (counts > 1),
            counts == 2,
            counts > 2,
        ],
    )
    yield contexts._replace(tallies=[np.zeros_like(contexts.hashes), *contexts.tallies])


def _merge_summaries(parts: pa.Table) -> pa.Table:
    return _encode_summary(
        parts["shard"][0].as_py(),
        sum(np.frombuffer(part, np.int64) for part in parts["planes"].to_pylist()),
    )


def _encode_summary(shard: int, values: Iterable[int]) -> pa.Table:
    planes = np.array([int(value) for value in values], np.int64).tobytes()
    return pa.table(
        {"shard": [shard], "entries": [0], "widths": [b""], "planes": [planes]}
    )


def _estimate_discounts(*counts_of_counts: int) -> tuple[float, float, float]:
    """Estimate the discounts from the number of n-grams with a count of exactly 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return tuple(
        estimate if estimate > 0 else fallback
        for estimate, fallback in zip(estimates, FALLBACK_DISCOUNTS)
    )


def _score_texts(
    reader: HashTableReader, model: NgramModel, texts: pa.Array
) -> pa.Array:
    ngrams = _Ngrams(reader, model.vocabulary, texts, len(model.tables))
    probability = np.full(ngrams.bounds[-1], 1 / (model.word_count + 1))
    context_total = model.empty_context[0]
    backoff_mass = np.dot(model.discounts[0], model.empty_context[1:])
    for n, table in enumerate(model.tables, 1):
        begin_context_hash = combine(np.full((n, 1), _BEGIN_ID, np.uint64))
        entries = reader.lookup(
            table, np.append(combine(ngrams.words[-n:]), begin_context_hash)
        )
        counts = entries[0, :-1]
        discounted_counts = counts - np.array([0, *model.discounts[n - 1]]).take(
            counts, mode="clip"
        )
        np.divide(
            discounted_counts + backoff_mass * probability,
            context_total,
            out=probability,
            where=context_total > 0,
        )
        if n < len(model.tables):
            # The n-gram ending at each token is the context for the next token.
            context_stats = entries[1], np.dot(model.discounts[n], entries[2:])
            context_total, backoff_mass = (
                ngrams.previous(values[:-1], values[-1]) for values in context_stats
            )

    unigram_probability = (ngrams.frequency + 1) / (
        model.token_count + model.word_count + 1
    )
    return struct_array(
        n_tokens=np.diff(ngrams.bounds),
        n_known=segment_sums(ngrams.frequency > 0, ngrams.bounds),
        unigram_score=segment_sums(np.log10(unigram_probability), ngrams.bounds),
        score=segment_sums(np.log10(probability), ngrams.bounds),
    )
