"""Enrich topic messages against a changing bank table, using as-of joins and replay of unmatched messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from bankweave.domain import LOOKUP_COLUMNS, MATCH_THRESHOLD
from bankweave.operators.joins import MATCH, join_lookup, join_on
from bankweave.operators.similarity_join import similar_pairs
from bankweave.operators.temporal import BEGINNING, END, join_min_active_value
from bankweave.plans.lookup import apply_changes, bank_versions, read_lookup_and_changes
from bankweave.plans.names import link_to_banks
from bankweave.sinks.batches import BatchTable
from bankweave.sources.tables import LOOKUP_SCHEMA
from bankweave.streaming.consumers import enrich_stream
from bankweave.streaming.messages import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    parse_topic_complaints,
)
from bankweave.streaming.replay import stream_archived_topic
from bankweave.streaming.topic_job import link_messages, lookup_loader
from bankweave.workspace import materialize, new_scratch_path, temporary_results

_NAMED_SCHEMA = f"{POSITION_SCHEMA}, clean_name string"


def link_as_of(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each message to the best-matching ``bank_versions`` row valid at ``produced_at``, dropping unmatched ones.

    The similarity join runs once against all historical bank names; only the choice of candidate depends on time.
    """
    versions = materialize(versions)
    pairs = similar_pairs(
        messages.select("clean_name"), versions.select("banco_ds_nome"), MATCH_THRESHOLD
    )
    rank_key = struct(
        (-col("score")).alias("loss"),
        "banco_ds_nome",
        struct(*LOOKUP_COLUMNS).alias("bank"),
    )
    intervals = join_on(
        _prune_dominated_versions(versions), pairs, ["banco_ds_nome"], ["name"]
    ).select(
        "probe",
        coalesce(unix_micros("valid_from"), lit(BEGINNING)),
        coalesce(unix_micros("valid_to"), lit(END)),
        rank_key,
    )
    linked = join_min_active_value(
        messages,
        intervals,
        "clean_name",
        unix_micros("produced_at"),
        POSITION_COLUMNS,
        "best",
    )
    return linked.select(
        *POSITION_COLUMNS,
        "clean_name",
        "best.bank.*",
        (-col("best.loss")).alias("score"),
    )


def enrich_as_of(
    messages: DataFrame,
    load_versions: Callable[[], DataFrame],
    root: str,
    follow: str | None = None,
) -> BatchTable:
    """Append matched messages to ``enriched`` with the bank version valid at their event time, even if they are late.

    Versions are reloaded for each micro-batch and must include all changes up to that batch's latest message.
    """
    schema = f"{_NAMED_SCHEMA}, {LOOKUP_SCHEMA}, score double"
    enriched = BatchTable(messages.sparkSession, f"{root}/enriched", schema)
    parsed = parse_topic_complaints(messages).select(
        *POSITION_COLUMNS, "produced_at", "clean_name"
    )
    enrich_stream(
        parsed, load_versions, link_as_of, enriched.append, f"{root}/checkpoint", follow
    )
    return enriched


class UnmatchedMessageStore:
    """Stores messages whose name matched no bank, so they can be replayed after the bank table is updated."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.parked = BatchTable(spark, f"{root}/parked", _NAMED_SCHEMA)
        self.recovered = BatchTable(
            spark,
            f"{root}/recovered",
            f"{_NAMED_SCHEMA}, banco_id bigint, score double",
        )

    def park(
        self,
        messages: DataFrame,
        load_lookup: Callable[[], DataFrame],
        follow: str | None = None,
    ) -> None:
        def append_unmatched(linked: DataFrame, batch_id: int) -> None:
            self.parked.append(
                linked.filter(col("clean_name").isNotNull() & col(MATCH).isNull()),
                batch_id,
            )

        parsed = parse_topic_complaints(messages).select(
            *POSITION_COLUMNS, "clean_name"
        )
        link_messages(parsed, load_lookup, append_unmatched, self.root, follow)

    def waiting(self) -> DataFrame:
        return self.parked.read().join(
            self.recovered.read(), POSITION_COLUMNS, "left_anti"
        )

    def replay(self, lookup: DataFrame) -> None:
        """Retry pending messages against ``lookup`` and append the matches to ``recovered``. The rest stay pending."""
        with temporary_results(lookup.sparkSession):
            self.recovered.append(
                link_to_banks(self.waiting(), lookup).select("*", f"{MATCH}.banco_id")
            )


def _prune_dominated_versions(versions: DataFrame) -> DataFrame:
    """Drop versions that can never be the best match because a bank with a lower id has always had the same name."""
    always_valid = versions.filter(
        col("valid_from").isNull() & col("valid_to").isNull()
    )
    min_id_by_name = always_valid.groupBy("banco_ds_nome").agg(
        F.min("banco_id").alias("holder")
    )
    joined = join_lookup(versions, min_id_by_name, ["banco_ds_nome"], "left")
    return joined.filter(col("banco_id") <= coalesce("holder", "banco_id"))


def stream_enrich_changing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the message stream against a changing bank table, so that later messages reflect the updates."""

    def load_versions() -> DataFrame:
        return bank_versions(*read_lookup_and_changes(spark, data_dir))

    return enrich_as_of(
        stream_archived_topic(spark, data_dir),
        load_versions,
        new_scratch_path(spark, "as-of"),
    ).read()


def stream_replay_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store unmatched messages, replay them against the updated bank table, and return those that now match."""
    unmatched_store = UnmatchedMessageStore(spark, new_scratch_path(spark, "parked"))
    unmatched_store.park(
        stream_archived_topic(spark, data_dir), lookup_loader(spark, data_dir)
    )
    unmatched_store.replay(apply_changes(*read_lookup_and_changes(spark, data_dir)))
    return unmatched_store.recovered.read()
