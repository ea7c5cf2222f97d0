"""Tests for readers, writers and stored tables: on-disk output, idempotent reruns and failure handling."""

import csv
import json
import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error
from bankweave.domain import BANKS_LAYOUT
from bankweave.session import session_settings
from bankweave.sinks.batches import BatchTable, MergedTable
from bankweave.sinks.files import write_csv, write_json_blocks, write_snapshot
from bankweave.sources.delimited import read_csv_glob, read_typed_csv
from bankweave.sources.files import read_lines, read_records
from bankweave.sources.folders import BLOCK_BYTES_SETTING
from bankweave.workspace import (
    materialize,
    new_scratch_path,
    get_shared_folder,
    temporary_results,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.comparing import assert_same_rows, rows_of


def write_folder(path, **files):
    for name, content in files.items():
        (path / f"{name}.csv").write_bytes(content)
    return str(path)


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1"])
def test_line_numbers_match_for_whole_and_split_files(
    spark, tmp_path, any_limits, encoding
):
    content = "".join(
        f"línea {n}" + ("\n", "\r\n", "\r", "\n\n")[n % 4] for n in range(3_000)
    ).encode("utf-8-sig")
    lines = list(
        filter(
            None, content.decode(encoding.replace("utf-8", "utf-8-sig")).splitlines()
        )
    )
    expected = [
        ("a.csv", number, lines[0], line) for number, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        read_lines(spark, write_folder(tmp_path, a=content), encoding), expected
    )


def test_split_quoted_file_is_read_without_materializing_records(spark, tmp_path):
    records = [f'{n};"two\nlines"' for n in range(5_000)]
    scratch_dir = Path(urlsplit(new_scratch_path(spark, "step")).path).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    with session_settings(spark, {BLOCK_BYTES_SETTING: "9000"}):
        records_df = read_records(
            spark, write_folder(tmp_path, a="\n".join(records).encode()), ";"
        )
    assert_same_rows(
        records_df,
        [
            ("a.csv", None, number, records[0], record)
            for number, record in enumerate(records, 1)
        ],
    )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in set(scratch_dir.rglob("*.parquet")) - existing_files
        )
        < 100
    )


def test_quoted_records_can_span_multiple_blocks(spark, tmp_path):
    rng = random.Random(0)
    files = {"blank": b"\r\n" * 30}
    expected = [("blank.csv", "no_header", None, None, None)]

    def generate_field():
        content = "".join(
            rng.choices(
                ["é", "😀", '""', ";", "\n", "\r\n", "\r"], k=rng.choice([0, 2, 40])
            )
        )
        return rng.choice(["x", f'"{content}"'])

    for name in "abcdefghijklmnop":
        records = [
            ";".join(generate_field() for _ in range(rng.randint(1, 3)))
            for _ in range(40)
        ]
        text = "".join(
            rng.choice(["\n", "\r\n", "\r", "\n" * 30]) + record for record in records
        )
        files[name] = (text + rng.choice(["", "\n"])).encode(
            rng.choice(["utf-8", "utf-8-sig"])
        )
        expected += [
            (f"{name}.csv", None, number, records[0], record)
            for number, record in enumerate(records, 1)
        ]
    with session_settings(spark, {BLOCK_BYTES_SETTING: "25"}):
        assert_same_rows(
            read_records(spark, write_folder(tmp_path, **files), ";"), expected
        )


def test_typed_read_fails_on_malformed_line_only_in_strict_mode(spark, tmp_path):
    folder = write_folder(
        tmp_path, a=b'any header\nS1;1.229;ALFA;\nS2;x;BETA\nS3;1;"a;b"\n'
    )
    lenient_result = read_typed_csv(spark, folder, BANKS_LAYOUT, ";", strict=False)
    assert rows_of(lenient_result.accepted) == [("a.csv", 2, "S1", 1229, "ALFA")]
    assert_same_rows(
        lenient_result.refused.select("line_number", "reason"),
        [(3, "bad_number:cnpj"), (4, "field_count")],
    )
    with pytest.raises(Exception, match="a.csv, line 3"):
        read_typed_csv(spark, folder, BANKS_LAYOUT, ";").accepted.collect()


def test_glob_read_validates_headers(spark, tmp_path):
    pattern = write_folder(tmp_path, a=b"x;y\n1;2\n", b=b"y;x\n3;4\n") + "/*.csv"
    assert_same_rows(
        read_csv_glob(spark, pattern, ";", by_position=True), [("1", "2"), ("3", "4")]
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_glob(spark, pattern, ";").collect()


def test_csv_export_round_trips_through_standard_parser(spark, tmp_path):
    rows = [(str(n), value) for n, value in enumerate(EDGE_CASE_TEXTS)]
    write_csv(spark.createDataFrame(rows, "id string, value string"), str(tmp_path))
    parts = [
        list(csv.reader(file.open(newline="", encoding="utf-8")))
        for file in tmp_path.glob("*.csv")
    ]
    assert all(part[0] == ["id", "value"] for part in parts)
    assert sorted(record for part in parts for record in part[1:]) == sorted(
        [n, value or ""] for n, value in rows
    )


def test_empty_snapshot_contains_only_header(spark, tmp_path):
    write_snapshot(spark.range(3), str(tmp_path), {"id": "Número"})
    write_snapshot(spark.range(0), str(tmp_path), {"id": "Número"})
    assert [file.read_text("utf-8") for file in tmp_path.glob("*.csv")] == ["Número\n"]


def test_json_blocks_are_bounded_complete_and_overwritten(spark, tmp_path):
    for count in (99, 25):
        df = spark.range(count, numPartitions=2).withColumn(
            "ç", lit(None).cast("string")
        )
        write_json_blocks(df, str(tmp_path), block_rows=10)
    documents = [
        json.loads(file.read_bytes())["data"] for file in tmp_path.glob("part-*")
    ]
    assert sorted(map(len, documents)) == [2, 3, 10, 10]
    assert sorted((row["id"], row["ç"]) for rows in documents for row in rows) == [
        (n, None) for n in range(25)
    ]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(5),
            1,
            {"notes": spark.range(1).select(raise_error("disk full").cast("int"))},
        )
    table.append(spark.range(9), 0)
    assert_same_rows(table.read(), [(0,), (1,)])
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_merged_table_is_consistent_across_snapshots_and_replays(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, snapshot_every=2
    )
    for batch_id in (0, 1, 1, 2):
        table.merge(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)
    assert table.snapshots.ids() == [1]
    assert_same_rows(table.read(), [(0, 3), (1, 2), (2, 1)])


def test_temporary_results_cleans_up_only_files_created_in_its_scope(spark):
    retained_df = materialize(spark.range(3))
    with temporary_results(spark):
        temp_file = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert temp_file.is_relative_to(urlsplit(get_shared_folder(spark)).path)
    assert not temp_file.exists() and retained_df.count() == 3
