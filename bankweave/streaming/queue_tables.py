"""Tables maintained incrementally from the queue, which has unordered, at-least-once delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from bankweave import sql_terms as sql
from bankweave.domain import COMPLAINTS_LAYOUT
from bankweave.operators.ranking import last_per_key
from bankweave.plans.complaint_history import QUARTER_KEY, with_quarter_key
from bankweave.sinks.batches import MergedTable
from bankweave.sources.tables import read_table
from bankweave.streaming.channels import QUEUE
from bankweave.streaming.consumers import append_table, consume_batches
from bankweave.streaming.messages import parse_queue_complaints, require_message_ids
from bankweave.streaming.replay import stream_archived_queue, replay_with_restart
from bankweave.workspace import new_scratch_path

SEND_ORDER_COLUMNS = ["sent_at", "message_id"]

_FIGURE_FIELDS = [
    COMPLAINTS_LAYOUT[name]
    for name in ("indice", "qtd_procedentes", "qtd_total", "clientes_total")
]
_LATEST_SCHEMA = (
    "clean_name string, year_quarter string, message_id bigint, sent_at timestamp, "
    + ", ".join(f"{field.name} {field.notation.data_type}" for field in _FIGURE_FIELDS)
)


def land_once(messages: DataFrame, root: str, follow: str | None = None) -> DataFrame:
    """Deduplicate messages by ``message_id``, append them to a table under ``root``, and return that table.

    Redeliveries can be arbitrarily late, so there is no watermark and the state store retains every id. Each
    micro-batch only looks up its own ids.
    """
    return append_table(
        require_message_ids(messages).dropDuplicates(["message_id"]), root, follow
    )


def keep_latest_figures(
    messages: DataFrame, root: str, follow: str | None = None
) -> MergedTable:
    """Upsert messages into ``figures``, keeping the most recently sent one for each institution and quarter."""
    keep_latest = partial(last_per_key, keys=QUARTER_KEY, order=SEND_ORDER_COLUMNS)
    figures = MergedTable(
        messages.sparkSession, f"{root}/figures", _LATEST_SCHEMA, keep_latest
    )
    typed_columns = [COMPLAINTS_LAYOUT.typed(field.name) for field in _FIGURE_FIELDS]
    updates = with_quarter_key(parse_queue_complaints(messages)).select(
        *QUARTER_KEY, *SEND_ORDER_COLUMNS, *typed_columns
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        figures.merge(batch.dropna(subset=QUARTER_KEY), batch_id)

    consume_batches(updates, upsert_batch, f"{root}/checkpoint", follow)
    return figures


def stream_queue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the at-least-once queue in two runs into a table that contains each message exactly once."""
    root = new_scratch_path(spark, "landed")
    messages = read_table(spark, data_dir, "queue_messages")
    return replay_with_restart(
        messages, QUEUE, unix_seconds("sent_at"), partial(land_once, root=root)
    )


def stream_latest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each institution's latest quarterly figures up to date from the queue."""
    return keep_latest_figures(
        stream_archived_queue(spark, data_dir), new_scratch_path(spark, "latest")
    ).read()


DISTINCT_MESSAGES_SQL = (
    "SELECT DISTINCT message_id, sent_at, message_body FROM queue_messages"
)

LATEST_SENT_FIGURES_SQL = f"""
SELECT clean_name, year_quarter, message_id, sent_at, {sql.all_typed(_FIGURE_FIELDS)}
FROM {sql.QUEUE_COMPLAINTS} WHERE clean_name IS NOT NULL AND year_quarter IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clean_name, year_quarter ORDER BY sent_at DESC, message_id DESC) = 1"""
