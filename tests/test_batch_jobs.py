"""CLI tests for the batch jobs: side outputs, idempotent reruns and incremental loads."""

import json

import pytest

from bankweave.catalog import discover_queries
from bankweave.cli import main
from bankweave.domain import BANKS_LAYOUT, COMPLAINTS_LAYOUT, EMPLOYERS_LAYOUT
from bankweave.plans import complaint_history, delivery, relinking
from tests.comparing import assert_same_rows, assert_same_table, rows_of

EMPLOYER_ROW = ["Alfa", *["7"] * 19, "BANCO ALFA", "100"]
COMPLAINT_ROW = [
    "2021",
    "1º",
    "A",
    "B",
    "101",
    "BANCO ALFA (conglomerado)",
    "1.234,5",
    *["3"] * 5,
    " 3 ",
    "3",
]


def write_lines(path, sep, *lines, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(sep.join(line) + "\r\n" for line in lines).encode(encoding)
    )
    return path


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_run_and_evaluate_commands_write_results(spark, job, odd_tables, tmp_path):
    job("run", query="ratings_diff", data=odd_tables.folder, result=tmp_path / "diff")
    assert spark.read.parquet(str(tmp_path / "diff")).columns[-1] == "flagfield"
    job(
        "evaluate",
        complaints=odd_tables.path("complaints"),
        output=tmp_path / "out",
        formulas="next int = ano + 1",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out"))
        .filter("next = 2023")
        .select("line_id"),
        [
            [line["line_id"]]
            for line in odd_tables["complaints"]
            if line["ano"] == "2022"
        ],
    )


def test_delivery_build_from_raw_files_is_idempotent(spark, job, tmp_path):
    raw_dir = tmp_path / "raw"
    write_lines(
        raw_dir / "banks/a.csv",
        ";",
        BANKS_LAYOUT.headers,
        ["S1", "101", "BANCO ALFA - PRUDENCIAL"],
    )
    write_lines(
        raw_dir / "banks/b.tsv",
        "\t",
        BANKS_LAYOUT.headers,
        ["S2", "101", "BANCO ALFA"],
        ["S3", "0101", "BANCO ALFA"],
    )
    write_lines(
        raw_dir / "employers/a.csv",
        "|",
        EMPLOYERS_LAYOUT.headers,
        EMPLOYER_ROW,
        EMPLOYER_ROW,
    )
    write_lines(
        raw_dir / "complaints/a.csv",
        ";",
        COMPLAINTS_LAYOUT.headers,
        COMPLAINT_ROW,
        COMPLAINT_ROW,
        [*COMPLAINT_ROW[:12], "3", "3"],
    )
    for _ in range(2):
        job("deliver", raw=raw_dir, output=tmp_path)
        delivery_df = spark.read.parquet(str(tmp_path / "delivery/bank_complaints"))
        assert_same_rows(
            delivery_df.select("segmento", "clientes_ccs"),
            [("S1", "3"), ("S2", "3")] * 2,
        )

    write_lines(
        raw_dir / "banks/c.csv",
        ";",
        BANKS_LAYOUT.headers[::-1],
        ["BANCO ALFA", "101", "S4"],
    )
    with pytest.raises(Exception, match="header does not conform"):
        job("deliver", raw=raw_dir, output=tmp_path)
    assert delivery_df.count() == 4


def test_files_with_schema_drift_are_reported_or_quarantined(spark, job, tmp_path):
    write_lines(
        tmp_path / "banks/odd.csv", ";", ["Segmento", "CNPJ", "Name"], ["S1", "1", "A"]
    )
    write_lines(
        tmp_path / "employers/odd.csv",
        "|",
        EMPLOYERS_LAYOUT.headers[::-1],
        EMPLOYER_ROW,
    )
    for name, layer, reason, expected_count in ("banks", "reports", "renamed", 1), (
        "employers",
        "quarantine",
        "moved",
        0,
    ):
        job(f"load-{name}", folder=tmp_path / name, output=tmp_path)
        drift_df = spark.read.parquet(str(tmp_path / layer / name))
        assert rows_of(drift_df.drop("header")) == [("odd.csv", f"{reason}_columns")]
        assert (
            spark.read.parquet(str(tmp_path / "trusted" / name)).count()
            == expected_count
        )


def test_failed_strict_load_preserves_existing_tables(spark, job, tmp_path):
    write_lines(
        tmp_path / "inbox/a.csv",
        ";",
        COMPLAINTS_LAYOUT.headers,
        COMPLAINT_ROW,
        COMPLAINT_ROW[:5],
        encoding="cp1252",
    )
    job("load-legacy-complaints", folder=tmp_path / "inbox", output=tmp_path)
    with pytest.raises(ValueError, match="a.csv, line 3: field_count"):
        job(
            "load-legacy-complaints",
            "--strict",
            folder=tmp_path / "inbox",
            output=tmp_path,
        )
    for layer in ("trusted", "quarantine"):
        assert (
            spark.read.parquet(str(tmp_path / layer / "legacy_complaints")).count() == 1
        )


def test_every_line_is_either_accepted_or_quarantined(spark, job, odd_tables, tmp_path):
    job("validate", complaints=odd_tables.path("complaints"), output=tmp_path)
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert dict(accepted_df.dtypes)["indice"] == "double"
    accepted_ids = {line_id for (line_id,) in accepted_df.select("line_id").collect()}
    rejected_rows = [
        tuple(line.values())
        for line in odd_tables["complaints"]
        if line["line_id"] not in accepted_ids
    ]
    assert_same_rows(quarantine_df.drop("broken"), rejected_rows)


def test_complaint_merge_is_order_independent_and_idempotent(
    spark, job, odd_tables, tmp_path
):
    table = complaint_history.latest_metrics_table(spark, str(tmp_path))
    complaint_history.merge_complaint_files(
        odd_tables.read("complaints").filter("source_file LIKE 'reenvio%'"), table
    )
    for _ in range(2):
        job(
            "merge-complaints",
            complaints=odd_tables.path("complaints"),
            output=tmp_path,
        )
    assert_same_table(
        table.read().toArrow(), odd_tables.sql(complaint_history.LATEST_METRICS_SQL)
    )
    quarantined_count = table.changes.read_attached(
        "quarantine", "line_id bigint"
    ).count()
    assert quarantined_count + sum(
        row.versions for row in table.read().collect()
    ) == len(odd_tables["complaints"])


def test_delivery_refresh_is_idempotent(spark, job, odd_tables, tmp_path):
    for _ in range(2):
        job("refresh-delivery", data=odd_tables.folder, output=tmp_path)
    delivery_df = delivery.delivery_table(spark, str(tmp_path)).read()
    assert_same_table(
        delivery_df.drop("first_run").toArrow(), odd_tables.sql(delivery.DELIVERY_SQL)
    )


def test_links_are_restored_when_banks_reappear_in_lookup(
    spark, job, odd_tables, tmp_path
):
    job(
        "store-links",
        complaints=odd_tables.path("complaints"),
        lookup=odd_tables.path("bank_lookup"),
        output=tmp_path,
    )
    table = relinking.link_table(spark, str(tmp_path))
    unlinked_df = relinking.update_links(odd_tables.read("bank_lookup").limit(0), table)
    assert unlinked_df.count() == table.read(0, 0).dropna().count() > 0
    job("update-links", lookup=odd_tables.path("bank_lookup"), output=tmp_path)
    assert_same_rows(table.read(2), rows_of(table.read(0, 0)))


def test_export_and_model_commands_write_output_files(job, odd_tables, tmp_path):
    data_dir = odd_tables.folder
    table_path = odd_tables.path
    model_path = tmp_path / "model"
    options_by_command = {
        "convert-files": {"archive": table_path("landing_files")},
        "export-rated-banks": {"data": data_dir},
        "export-complaints": {"complaints": table_path("complaints")},
        "export-registry": {"banks": table_path("banks")},
        "export-profiles": {"data": data_dir},
        "train-matcher": {"reviews": table_path("name_reviews"), "model": model_path},
        "score-pairs": {"pairs": table_path("name_reviews"), "model": model_path},
    }
    for command, options in options_by_command.items():
        job(command, output=tmp_path / command, **options)
        assert any((tmp_path / command).rglob("part-*"))


def test_strict_quarter_pivot_fails_on_duplicate_names(job, odd_tables):
    with pytest.raises(ValueError, match="repeat within a period"):
        job("widen-quarters", "--strict", data=odd_tables.folder)


def test_delivery_loads_legacy_files_and_failed_run_preserves_tables(
    spark, job, tmp_path
):
    raw_dir = tmp_path / "raw"
    write_lines(
        raw_dir / "banks/a.csv", ";", BANKS_LAYOUT.headers, ["S1", "101", "BANCO ALFA"]
    )
    write_lines(
        raw_dir / "employers/a.csv", "|", EMPLOYERS_LAYOUT.headers, EMPLOYER_ROW
    )
    write_lines(
        raw_dir / "complaints/a.csv",
        ";",
        [*COMPLAINTS_LAYOUT.headers, ""],
        [*COMPLAINT_ROW, ""],
        encoding="cp1252",
    )
    job("deliver", raw=raw_dir, output=tmp_path)
    write_lines(
        raw_dir / "complaints/b.csv",
        ";",
        COMPLAINTS_LAYOUT.headers[::-1],
        COMPLAINT_ROW,
    )
    with pytest.raises(ValueError, match="complaints/b.csv"):
        job("deliver", raw=raw_dir, output=tmp_path)
    for table in ("trusted/complaints", "delivery/bank_complaints"):
        assert rows_of(
            spark.read.parquet(str(tmp_path / table)).select("trimestre")
        ) == [("1º",)]


def test_legacy_files_populate_delivery_table(spark, data_root):
    delivery_df = delivery.legacy_files_to_delivery(spark, str(data_root / "sf0.01"))
    assert delivery_df.columns == delivery.DELIVERY_COLUMNS
    assert delivery_df.filter("trimestre = '1º'").count() > 0
