import shutil

from bankweave.llm.__main__ import main
from bankweave.llm.language_model import score_documents, train_language_model
from bankweave.llm.queries import PACKING_TOKENIZER, tokenizer_path
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import documents, generate_text


def job(*arguments, **options):
    main([*arguments, *(f"--{name}={value}" for name, value in options.items())])


def test_job_output_can_be_used_as_next_job_input(spark, tmp_path):
    docs_path, benchmark_path, leaks_path, clean_path, packed_path = (
        str(tmp_path / name) for name in ("docs", "items", "leaks", "clean", "packed")
    )
    documents(spark, [generate_text(1, 70), generate_text(2, 90)]).write.parquet(
        docs_path
    )
    spark.createDataFrame(
        [(7, generate_text(2, 30))], "item_id long, text string"
    ).write.parquet(benchmark_path)
    job(
        "decontaminate",
        "--explain",
        docs=docs_path,
        benchmark=benchmark_path,
        result=leaks_path,
    )
    job("decontaminate", docs=docs_path, benchmark=benchmark_path, result=clean_path)
    job(
        "pack",
        docs=clean_path,
        tokenizer=tokenizer_path(PACKING_TOKENIZER),
        result=packed_path,
    )

    assert rows_of(spark.read.parquet(leaks_path).select("doc_id", "item_id")) == [
        (1, 7)
    ]
    assert_same_rows(
        spark.read.parquet(clean_path),
        rows_of(documents(spark, [generate_text(1, 70)])),
    )
    assert [
        len(sequence.ids) for sequence in spark.read.parquet(packed_path).collect()
    ] == [4 * 1024]


def test_saved_language_model_scores_another_corpus_from_copied_directory(
    spark, tmp_path
):
    model = train_language_model(
        documents(spark, [generate_text(n, 200) for n in range(5)]),
        folder=str(tmp_path / "model"),
    )
    shutil.copytree(tmp_path / "model", tmp_path / "a copy")
    unseen_df = documents(spark, [generate_text(9, 100), None])
    unseen_df.write.parquet(str(tmp_path / "others"))
    job(
        "score-perplexity",
        docs=tmp_path / "others",
        model=tmp_path / "a copy",
        result=tmp_path / "scores",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")),
        rows_of(score_documents(unseen_df, model)),
    )
