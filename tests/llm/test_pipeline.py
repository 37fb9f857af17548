"""Tests for each stage of the corpus pipeline. The email address and benchmark item are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barframe.llm.queries import table
from barframe.scratch import materialize
from tests.llm.samples import (
    INTERNAL_COLUMN_NAMES,
    collect_by_doc_id,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import make_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(15, 99)


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output_and_handles_edge_case_rows(
    spark, data_dir
):
    texts = {doc_id: generate_text(200, doc_id) for doc_id in range(100, 140)}
    texts |= {
        20: "12345",
        150: texts[100] + " more",
        21: f"{generate_text(50, 21)} {BENCHMARK_ITEM}",
        22: generate_text(50, 22) + " ann@example.org",
    }
    conflicting_columns = (
        "score",
        "rejected",
        "kept",
        "n_words",
        "pii_spans",
        "redacted_text",
        "length",
        "offset",
    )
    base_docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()],
    )
    docs = base_docs.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *conflicting_columns], F.lit("mine"))
    )
    docs = docs.unionByName(
        make_edge_case_documents(spark, *conflicting_columns), allowMissingColumns=True
    )

    ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    clean_ids = list(range(100, 140))
    assert ids_by_stage[0] == [None, 4, 5, 5, 6, 6, 21, 22, *clean_ids, 150]
    assert ids_by_stage[1] == [None, 4, 5, 6, 21, 22, *clean_ids]
    assert ids_by_stage[2] == ids_by_stage[3] == [None, 4, 5, 6, 22, *clean_ids]

    redacted = generate_text(50, 22) + " [EMAIL]"
    actual = collect_by_doc_id(docs, "text", "n_chars")
    assert actual[22] == (redacted, len(redacted)) and actual[100] == (
        texts[100],
        len(texts[100]),
    )
    assert set(collect_sorted_tuples(docs, *conflicting_columns)) == {
        ("mine",) * len(conflicting_columns)
    }
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(packed.filter("piece = 0"), "doc_id")
    ] == ids_by_stage[3]


def test_null_and_empty_texts_pass_through_intermediate_stages(spark, data_dir):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (1, None, None, None, None),
            (2, "", None, None, None),
            (3, "", None, None, 0),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert collect_sorted_tuples(
            stage(spark, docs, data_dir)
        ) == collect_sorted_tuples(docs)


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_packs_most_of_sample_corpus(spark, small_data):
    original_conf = spark.conf.getAll
    n_packed_docs = (
        corpus_pipeline.run(spark, small_data).select("doc_id").distinct().count()
    )
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.execution.arrow.maxBytesPerBatch" not in original_conf
    )
    assert 0.75 < n_packed_docs / table(spark, small_data, "documents").count() < 1
