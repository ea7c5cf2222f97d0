"""Tests that ingestion from a real directory skips no file because of its name and loses no message between commands."""

import pytest

from bankweave.sources.files import read_lines
from bankweave.streaming.channels import QUEUE, FolderChannel
from tests.comparing import assert_same_rows

CSV_NAMES = ["_a.csv", ".b.csv", "relatório 1.csv"]
NAMES = [*CSV_NAMES, "c.csv.gz"]
REGISTRY_CSV = "Segmento;CNPJ;Nome\nS2;101;BANCO ALFA\nS1;101;BANCO ALFA\n"


def delivered(folder, text, encoding="utf-8"):
    (folder / "year=2020").mkdir(parents=True)
    (folder / "empty.csv").touch()
    for name in [*NAMES, "year=2020/x.csv"]:
        (folder / name).write_text(text, encoding)
    return folder


def test_reads_all_top_level_files_regardless_of_name(spark, tmp_path, any_limits):
    lines_df = read_lines(spark, str(delivered(tmp_path, REGISTRY_CSV))).select(
        "file_name", "line"
    )
    assert_same_rows(
        lines_df, [(name, line) for name in NAMES for line in REGISTRY_CSV.splitlines()]
    )


def test_consumer_fails_on_message_without_id(spark, job, tmp_path):
    FolderChannel(str(tmp_path / "queue"), QUEUE).publish(
        spark.createDataFrame([(None, None, "2021")], QUEUE.schema)
    )
    with pytest.raises(Exception, match="has no id"):
        job("land-queue", queue=tmp_path / "queue", output=tmp_path)
