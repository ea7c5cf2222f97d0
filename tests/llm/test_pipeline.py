import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from bankweave.llm.queries import PACKING_TOKENIZER, tokenizer_path
from bankweave.workspace import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text

BENCHMARK_TEXT = generate_text(500, 30)


def write_benchmark(spark, output_dir):
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(output_dir / "benchmark.parquet"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_text(100 + n, 200) for n in range(60)}
    shared_passage = generate_text(501, 60, line_words=20)
    clean_texts[3] += f"\n{shared_passage}"
    dirty_texts = {
        60: "Too short.",
        61: generate_text(61, 200).replace(" ", "### "),
        62: clean_texts[1],
        63: f"{shared_passage}\n{generate_text(63, 200)}",
        64: clean_texts[2].replace("\n", " "),
        65: f"{generate_text(65, 100)} {BENCHMARK_TEXT} {generate_text(66, 100)}",
    }
    documents(spark, list((clean_texts | dirty_texts).items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_benchmark(spark, tmp_path)

    tokens_by_doc_id = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc_id.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc_id.items()
    } == clean_texts | {63: generate_text(63, 200)}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_docs, tmp_path):
    write_benchmark(spark, tmp_path)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df = odd_docs
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == odd_docs.dtypes
    filtered_rows = docs_df.collect()
    assert sorted((row.doc_id for row in filtered_rows), key=repr) == [6, 6, 8, None]
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"own"}
        for row in filtered_rows
    )
    assert pack_stage(spark, docs_df, str(tmp_path)).filter("start = 0").count() == len(
        filtered_rows
    )


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
