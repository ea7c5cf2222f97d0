"""Compare queries that cannot be expressed in SQL with brute-force reference implementations in plain Python."""

import json
from collections import Counter
from math import ceil

import pytest
from bankweave.recipes import values
from bankweave.streaming import backlog
from bankweave.streaming.messages import topic_member_census
from tests.brute_force import files, messages, names
from tests.comparing import assert_same_rows, rows_of


def test_backlog_is_linked_in_bounded_consecutive_batches(dataset):
    links = dataset.run(backlog.queue_backlog_catch_up)
    assert_same_rows(
        links.drop_columns("batch_number"), messages.delivery_links(dataset)
    )
    batch_sizes = Counter(links["batch_number"].to_pylist())
    assert sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
    assert all(size <= max(ceil(len(links) / 5), 10) for size in batch_sizes.values())


def test_json_serialization_round_trips(dataset):
    parsed = {
        key: json.loads(payload)
        for key, payload in rows_of(dataset.run(values.banks_as_messages))
    }
    assert parsed == {row["banco_id"]: row for row in dataset["bank_lookup"]}


def test_typed_json_fields_match_source_messages(dataset):
    typed_values = {
        row[:2]: row[2:] for row in rows_of(dataset.run(values.topic_message_totals))
    }
    assert len(typed_values) == len(dataset["topic_messages"])
    for report in messages.reports(dataset):
        raw_fields = report.members or {}
        if raw_fields.get("Instituição financeira", "").startswith('"'):
            assert (typed_values[report.position][0] or None) == report.fields[5]
        if raw_fields.get("Quantidade total de reclamações", "")[:1].isdigit():
            assert typed_values[report.position][1] == float(report.fields[10])
