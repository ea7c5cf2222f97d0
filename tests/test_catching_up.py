"""Tests for backlog processing, enrichment from a changing lookup table, and multi-channel consolidation."""

import csv
import json
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import ArrayType
from bankweave.streaming import any_lookup, backlog, consolidation
from bankweave.streaming.channels import TOPIC, FolderChannel
from bankweave.streaming.replay import stream_archived_queue
from bankweave.workspace import BatchCache, materialize
from tests.brute_force import messages
from tests.comparing import assert_same_rows, rows_of

INSTITUTION_FIELD = "Instituição financeira"


def create_topic(spark, path, *payloads):
    """Create a topic that delivers one message per micro-batch, with timestamps one day apart."""
    topic = FolderChannel(str(path), TOPIC, files_per_batch=1)
    for offset, payload in enumerate(payloads):
        message = 0, offset, datetime(2023, 3, 1 + offset, tzinfo=UTC), payload.encode()
        topic.publish(spark.createDataFrame([message], TOPIC.schema).coalesce(1))
    return topic


def read_csv_records(folder):
    for file in Path(folder).glob("batch=*/layout=*/part=*/part-*"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            yield from csv.DictReader(csv_file)


@contextmanager
def watched_writes(file_format):
    """Yield a list that captures every DataFrame written in the given format inside the `with` block."""
    written_dfs = []
    original_write = getattr(DataFrameWriter, file_format)

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, file_format, spy_write):
        yield written_dfs


def run_consolidation(spark, folder, reports):
    """Consolidate the reports and return the bank-quarter and channel usage DataFrames."""
    metrics_ddl = ", ".join(f"{name} bigint" for name in consolidation.FIGURES)
    schema = f"channel string, reported_at timestamp, place array<bigint>, clean_name string, year_quarter string, {metrics_ddl}"
    banks = [
        (2, "BANCO ALFA"),
        (1, "BANCO ALFA"),
        (1, "CAIXA UNIDA"),
        (None, "BANCO SEM CHAVE"),
        (3, None),
    ]
    lookup_df = materialize(
        spark.createDataFrame(banks, "banco_id bigint, banco_ds_nome string")
    )
    quarters_df = consolidation.consolidate_channels(
        spark.createDataFrame(reports, schema), lookup_df, str(folder)
    )
    return quarters_df, spark.read.parquet(str(folder / "channel_usage"))


def test_backlog_is_processed_exactly_once_after_restart(spark, odd_tables, tmp_path):
    expected = list(messages.delivery_links(odd_tables))
    max_batch_size = len(expected) // 2 + 1
    load_calls = []

    def load_banks():
        load_calls.append(len(load_calls))
        if len(load_calls) == 2:
            raise ConnectionError("the database is down")
        return odd_tables.read("banks")

    def run_consumer():
        return backlog.process_backlog(
            stream_archived_queue(spark, odd_tables.folder),
            load_banks,
            max_batch_size,
            str(tmp_path),
        )

    with pytest.raises(Exception, match="the database is down"):
        run_consumer()
    links = run_consumer()
    assert_same_rows(links.read().drop("batch_number"), expected)
    batch_numbers, received_counts, matched_counts = zip(
        *rows_of(backlog.read_batch_stats(links))
    )
    assert sorted(batch_numbers) == [1, 2] and sorted(received_counts) == [
        len(expected) - max_batch_size,
        max_batch_size,
    ]
    assert sum(matched_counts) == sum(bank is not None for _, bank in expected)


def test_values_stay_aligned_with_headers_when_schema_changes(spark, tmp_path):
    message = {
        INSTITUTION_FIELD: "BANCO ALFA",
        "size": "sent",
        'odd, "name"': "two\nlines",
        "empty": "",
        "nested": [1, 2],
    }
    topic = create_topic(
        spark, tmp_path / "topic", json.dumps(message), json.dumps(message)
    )
    lookup_dfs = [
        spark.createDataFrame(
            [("BANCO ALFA", None), ("BANCO ALFA", 10), ("BANCO ALFA", 9)],
            "name string, `no.` int",
        ),
        spark.createDataFrame(
            [(None, "BANCO ALFA", "S1")], "size string, name string, Empty string"
        ),
    ]
    output = any_lookup.enrich_from_any_lookup(
        topic.subscribe(spark), lookup_dfs.pop, "name", str(tmp_path)
    )

    base_record = message | {"nested": "[1, 2]", "name": "BANCO ALFA"}
    expected = [base_record | {"no.": "9"}, base_record | {"size": "", "Empty": "S1"}]
    assert sorted(
        list(record.items()) for record in read_csv_records(output.path)
    ) == sorted(list(r.items()) for r in expected)


def test_batch_is_cached_without_array_columns(spark, tmp_path):
    topic = create_topic(
        spark,
        tmp_path / "topic",
        json.dumps({INSTITUTION_FIELD: "BANCO ALFA", "size": 3}),
    )
    lookup_df = spark.createDataFrame([("BANCO ALFA",)], "name string")
    with patch.object(
        type(lookup_df), "persist", autospec=True, side_effect=type(lookup_df).persist
    ) as persist_spy:
        output = any_lookup.enrich_from_any_lookup(
            topic.subscribe(spark), lambda: lookup_df, "name", str(tmp_path)
        )
    cached_types = [
        field.dataType
        for call in persist_spy.call_args_list
        for field in call.args[0].schema
    ]
    assert cached_types and not any(
        isinstance(data_type, ArrayType) for data_type in cached_types
    )
    assert list(read_csv_records(output.path)) == [
        {INSTITUTION_FIELD: "BANCO ALFA", "size": "3", "name": "BANCO ALFA"}
    ]


def test_merged_messages_are_written_once_and_values_scanned_once(
    spark, tmp_path, capsys
):
    topic = create_topic(
        spark,
        tmp_path / "topic",
        json.dumps({INSTITUTION_FIELD: "BANCO ALFA", "size": 3}),
    )
    lookup_df = spark.createDataFrame([("BANCO ALFA",)], "name string")
    with watched_writes("parquet") as parquet_writes, watched_writes(
        "text"
    ) as text_writes:
        any_lookup.enrich_from_any_lookup(
            topic.subscribe(spark), lambda: lookup_df, "name", str(tmp_path)
        )
    assert sum("merged_fields" in df.columns for df in parquet_writes) == 1
    text_writes[0].explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("field_value" in scan for scan in scans) == 1


def test_enrichment_preserves_rows_across_duplicate_invalid_and_empty_batches(
    spark, tmp_path, any_limits
):
    # All payloads are synthetic, including the intentionally malformed one.
    valid_payload = json.dumps({INSTITUTION_FIELD: "BANCO ALFA", "size": None}).encode()
    invalid_payloads = [None, b"", b"{}", b'{"cut']
    topic = FolderChannel(str(tmp_path / "topic"), TOPIC, files_per_batch=1)
    sent_at = datetime(2023, 3, 1, tzinfo=UTC)
    for batch in (
        [(0, 7, sent_at, valid_payload)] * 2 + [(0, None, None, valid_payload)],
        [(1, 0, sent_at, payload) for payload in invalid_payloads],
        [],
    ):
        topic.publish(spark.createDataFrame(batch, TOPIC.schema).coalesce(1))
    lookup_df = materialize(
        spark.createDataFrame(
            [("BANCO ALFA",), ("BANCO ALFA",), ("",), (None,)], "name string"
        )
    )
    output = any_lookup.enrich_from_any_lookup(
        topic.subscribe(spark), lambda: lookup_df, "name", str(tmp_path)
    )

    merged_df = any_lookup.read_merged_messages(output).select(
        "topic_offset", "merged_fields.field_value"
    )
    assert_same_rows(
        merged_df,
        [(offset, ["BANCO ALFA", None, "BANCO ALFA"]) for offset in (7, 7, None)],
    )
    assert (
        list(read_csv_records(output.path))
        == [{INSTITUTION_FIELD: "BANCO ALFA", "size": "", "name": "BANCO ALFA"}] * 3
    )
    assert_same_rows(
        output.read_attached("rejects", "payload binary"),
        [(payload,) for payload in invalid_payloads],
    )


def test_batch_cache_evicts_results_unused_by_latest_batch(spark):
    cache, files = BatchCache(spark), []
    for version in "aab":
        with cache.batch():
            files.append(
                Path(
                    urlsplit(
                        cache.get(
                            version, lambda: materialize(spark.range(1))
                        ).inputFiles()[0]
                    ).path
                )
            )
    assert files[0] == files[1] and [file.exists() for file in files] == [
        False,
        False,
        True,
    ]
    cache.close()
    assert not files[2].exists()


def test_every_report_is_counted_as_used_or_dropped(spark, job, odd_tables, tmp_path):
    tables = {
        "complaints": "complaints",
        "queue": "queue_messages",
        "topic": "topic_messages",
        "lookup": "bank_lookup",
    }
    job(
        "consolidate",
        output=tmp_path,
        **{option: odd_tables.path(name) for option, name in tables.items()},
    )
    sent_counts = {
        "file": len(odd_tables["complaints"]),
        "queue": len(
            {message["message_id"] for message in odd_tables["queue_messages"]}
        ),
        "topic": sum(
            report.members is not None for report in messages.reports(odd_tables)
        ),
    }
    used_counts = map(
        sum, zip(*(row[-3:] for row in messages.bank_quarters(odd_tables)))
    )
    expected = [
        (channel, count, sent_counts[channel] - count)
        for channel, count in zip(sent_counts, used_counts)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "channel_usage")), expected)


def test_reports_are_aggregated_before_single_join_to_banks(spark, tmp_path, capsys):
    reports = [
        ("file", None, [line], "BANCO ALFA", f"2021_{1 + line % 2}", line, 0, 0)
        for line in range(200)
    ]
    with patch.object(
        consolidation, "link_to_banks", wraps=consolidation.link_to_banks
    ) as link_spy:
        with watched_writes("parquet") as parquet_writes:
            quarters_df, _ = run_consolidation(spark, tmp_path, reports)
    assert_same_rows(
        quarters_df.select("qtd_procedentes", "file_reports"), [(198, 100), (199, 100)]
    )
    assert link_spy.call_args.args[0].count() == 2
    for df in parquet_writes:
        df.explain()
    assert capsys.readouterr().out.count("LeftOuter") == 1


def test_consolidation_handles_name_variants_nulls_and_duplicates(
    spark, tmp_path, any_limits
):
    early, late = (datetime(2023, 3, day, tzinfo=UTC) for day in (1, 2))
    reports = [
        *[("file", late, [9], "BANCO ALFA", "2021_1", 9, 9, 9)] * 2,
        ("topic", late, [1, 2], "BANCO ALFO", "2021_1", None, 1, None),
        ("topic", late, [0, 7], "CAIXA UNIDA", "2021_1", 8, 8, 8),
        ("topic", early, [5, 5], "BANCO ALFO", "2021_1", 7, 7, 7),
        ("topic", None, [6, 6], "BANCO ALFA", "2021_1", 6, 6, 6),
        ("file", None, [None], "BANCO ALFA", "2021_2", None, None, None),
        ("topic", late, [7, 7], "BANCO ALFA", None, 5, 5, 5),
        *(
            ("file", late, [3], name, "2021_1", 4, 4, 4)
            for name in (None, "", "OUTRO", "BANCO SEM CHAVE")
        ),
    ]
    quarters_df, usage_df = run_consolidation(spark, tmp_path, reports)
    expected = [
        (1, "2021_1", "topic", late, None, 1, None, 2, 0, 4),
        (1, "2021_2", "file", None, None, None, None, 1, 0, 0),
    ]
    assert_same_rows(quarters_df, expected)
    assert_same_rows(usage_df, [("file", 3, 4), ("topic", 4, 1)])
    assert usage_df.dtypes == [
        ("channel", "string"),
        ("used", "bigint"),
        ("dropped", "bigint"),
    ]
    assert list(map(rows_of, run_consolidation(spark, tmp_path, reports[-2:]))) == [
        [],
        [("file", 0, 2)],
    ]
    assert list(map(rows_of, run_consolidation(spark, tmp_path, []))) == [[], []]
