from random import Random

import pytest

import corpus_pipeline
from flatledger.llm.frames import stored
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.llm.test_packing import check_packed_segments


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    docs_df = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, ids_of):
    rng = Random(7)
    clean_rows = [(doc_id, generate_text(rng, 150)) for doc_id in range(100, 160)]
    # Synthetic low-quality documents.
    noisy_rows = [
        (doc_id, generate_text(rng, 150).replace(" ", "$$$ "))
        for doc_id in range(200, 230)
    ]
    benchmark_text = generate_text(rng, 30)
    unique_line = " ".join(words(rng, 40))
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, f"{clean_rows[1][1]}\n{unique_line}"),
        (302, clean_rows[2][1].replace("\n", " ")),
        (303, f"{generate_text(rng, 80)} {benchmark_text}"),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + noisy_rows]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + noisy_rows + injected_rows,
        labels,
        [(1, benchmark_text)],
    )

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert dropped_ids == [set(range(200, 230)), {300}, {302}, {303}]
    expected = [*clean_rows, (301, unique_line)]
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == [
        (*row, len(row[1])) for row in expected
    ]
    check_packed_segments(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect(),
        expected,
        ids_of,
        4096,
    )


@pytest.mark.parametrize(
    ("rows", "survivors"), [(make_edge_case_rows(), 7), ([], 0)], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows, survivors):
    segments_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [], [(None, None)])
    )
    assert segments_df.where("start = 0").count() == survivors
