"""Check that approximate queries stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from math import ceil, floor

import pyarrow as pa
import pytest

from bankweave import sql_terms as sql
from bankweave.domain import COMPLAINTS_LAYOUT
from bankweave.operators.similarity_join import best_matches
from bankweave.plans.complaint_reports import (
    approx_distinct_institutions,
    approx_index_quantiles,
)
from bankweave.plans.linking import approx_fuzzy_link
from bankweave.plans.names import extract_reported_names
from bankweave.streaming.channels import QUEUE, FolderChannel
from bankweave.streaming.monitoring import (
    approx_frequent_senders,
    track_frequent_senders,
)
from tests.brute_force import messages, names
from tests.comparing import rows_of


def assert_frequent_senders(result, tables):
    counts = Counter(
        filter(
            None,
            (
                names.clean(fields[5])
                for _, _, fields in messages.parse_queue_complaints(tables)
            ),
        )
    )
    actual, total = rows_of(result), counts.total()
    assert {name for name, count in counts.items() if count >= total / 1_000} <= {
        name for name, _, _ in actual
    }
    for name, total_messages, estimate in actual:
        assert (
            total_messages == total
            and abs(estimate - counts[name]) <= total / 2_000 <= counts[name]
        )


def assert_near_optimal(result, best_scores):
    actual_scores = {
        name: score
        for name, bank, score in rows_of(result)
        if score == names.passing_score(name, bank) > 0
    }
    assert len(actual_scores) == len(result)
    assert all(
        actual_scores[name] == 100
        for name, score in best_scores.items()
        if score == 100
    )
    fuzzy_hits = [
        actual_scores.get(name) == score
        for name, score in best_scores.items()
        if score < 100
    ]
    assert sum(fuzzy_hits) >= floor(0.9 * len(fuzzy_hits))


def test_distinct_counts(dataset):
    exact = dataset.sql(f"""
        SELECT label, count(*), count(DISTINCT clean_name), count(DISTINCT {sql.typed(COMPLAINTS_LAYOUT["cnpj_if"])})
        FROM (SELECT *, unnest(['all', coalesce(year_quarter, 'none')]) AS label FROM {sql.KEYED_COMPLAINTS})
        GROUP BY 1""")
    assert {
        label: (line_count, counts)
        for label, line_count, *counts in rows_of(
            dataset.run(approx_distinct_institutions)
        )
    } == {
        label: (line_count, pytest.approx(counts, rel=0.05))
        for label, line_count, *counts in rows_of(exact) or [("all", 0, 0, 0)]
    }


def test_index_quantiles(dataset):
    values_by_quarter = defaultdict(list)
    for quarter, index in rows_of(
        dataset.sql(
            f"SELECT year_quarter, indice FROM {sql.LATEST_COMPLAINTS} ORDER BY 2"
        )
    ):
        values_by_quarter[quarter] += [] if index is None else [index]
    actual = rows_of(dataset.run(approx_index_quantiles))
    assert len(actual) == 5 * sum(map(bool, values_by_quarter.values()))
    for quarter, percentile, count, value in actual:
        assert count == len(values_by_quarter[quarter])
        min_rank = floor((percentile - 0.5) * count / 100)
        max_rank = ceil((percentile + 0.5) * count / 100)
        assert value in values_by_quarter[quarter][max(min_rank - 1, 0) : max_rank]


def test_frequent_senders(dataset):
    assert_frequent_senders(dataset.run(approx_frequent_senders), dataset)


def test_frequent_senders_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    senders = [f"rare {n}" for n in range(150_000)] + [
        f"busy {n}" for n in range(300) for _ in range(n)
    ]
    random.Random(0).shuffle(senders)
    queue_messages = [
        {"message_id": 0, "sent_at": None, "message_body": f";;;;;{name}"}
        for name in senders
    ]
    channel = FolderChannel(str(tmp_path / "queue"), QUEUE, files_per_batch=2)
    channel.publish(
        spark.createDataFrame(
            pa.Table.from_pylist(queue_messages).select(["message_body"])
        ).coalesce(4)
    )
    assert_frequent_senders(
        track_frequent_senders(channel.subscribe(spark), str(tmp_path)),
        {"queue_messages": queue_messages},
    )


def test_approximate_links(dataset):
    lookup = dataset["bank_lookup"]
    best_scores = {
        name: score
        for name in names.count_reported_names(dataset)
        if (score := names.find_best_match(name, lookup)[1])
    }
    assert_near_optimal(dataset.run(approx_fuzzy_link), best_scores)


def test_approximate_links_with_large_lookup(large_tables):
    join_inputs = extract_reported_names(
        large_tables.read("complaints")
    ), large_tables.read("bank_lookup").select("banco_ds_nome")
    best_scores = {
        name: score for name, _, score in rows_of(best_matches(*join_inputs, 90))
    }
    assert_near_optimal(large_tables.run(approx_fuzzy_link), best_scores)
