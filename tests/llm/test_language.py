"""Tests for language identification. The toy languages are synthetic."""

import re
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from barframe.llm.language import BUCKETS, fit_language_model, identify_languages
from barframe.llm.queries import predicted_languages, table
from barframe.llm.sampling import SampleBound, balanced_sample, join_sampled_labels
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import make_df, collect_sorted_tuples

ALPHABETS = {
    "north": "abdeghiklmnoprstu",
    "south": "abdeghiklmnopcvzé",
    "greek": "αβγδεζηθικλμνξοπ",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(80, seed, letters), language)
        for language, letters in ALPHABETS.items()
        for seed in range(100, 220)
    ]
    return fit_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "north"), ("123", "digits"), ("words", None)],
        )
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = table(spark, medium_data, "documents")
    predicted = predicted_languages(spark, medium_data).toArrow()
    labels = collect_by_doc_id(docs, "lang")
    rows = predicted.to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.01

    held_out = F.col("doc_id").isin([row["doc_id"] for row in rows if row["held_out"]])
    relabelled = docs.withColumns(
        {
            "lang": F.when(held_out, "xx").otherwise(F.col("lang")),
            "source": F.lit("other"),
        }
    )
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(predicted_languages(spark, str(tmp_path)), predicted)


def test_scores_are_calibrated_on_short_texts(model):
    cases = [
        (language, generate_text(3, seed, ALPHABETS[language]))
        for language in ("north", "south")
        for seed in range(1000, 1600)
    ]
    results = [(model.predict(text, 0.5), language) for language, text in cases]
    accuracy = np.mean(
        [predicted == language for (predicted, _, _), language in results]
    )
    assert accuracy > 0.85
    assert np.mean([score for (_, score, _), _ in results]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_rejects_unknown_scripts_and_low_confidence_predictions(model):
    assert model.languages == ("greek", "north", "south")
    assert model.predict(generate_text(50, 1, "абвгдежзиклмн"), min_score=0)[2]
    assert model.predict(generate_text(50, 1, "abdeghiklmnop"), min_score=0.99)[2]
    assert model.predict(
        generate_text(50, 1, ALPHABETS["greek"]).upper(), min_score=0.99
    ) == ("greek", pytest.approx(1, abs=0.01), False)


def test_prediction_uses_full_text_not_just_prefix(model):
    assert (
        model.predict(
            f"{generate_text(2_000, 1)} {generate_text(20_000, 2, ALPHABETS['greek'])}",
            0.5,
        )[0]
        == "greek"
    )


def test_prediction_is_softmax_of_mean_subword_embedding_with_alphabetical_tie_break(
    model,
):
    text = f"{generate_text(700, 1, ALPHABETS['north'])}, 12 {generate_text(700, 2, ALPHABETS['south']).upper()}!"
    normalized = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    buckets = []
    for length in (2, 3, 4):
        for start in range(len(normalized) - length + 1):
            ngram_hash = 0
            for char in normalized[start : start + length]:
                ngram_hash = (ngram_hash ^ ord(char)) * 0x9E3779B1 % 2**32
            buckets.append(ngram_hash * BUCKETS >> 32)
    exp_logits = np.exp(
        model.embeddings[buckets].mean(axis=0, dtype=float)
        @ model.weights
        / model.temperature
    )
    assert model.predict(text, 0)[:2] == (
        model.languages[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum(), 1e-4),
    )
    assert replace(model, weights=model.weights * 0).predict(text, 0.5) == (
        "greek",
        pytest.approx(1 / 3),
        True,
    )


def test_fit_learns_all_languages_from_long_texts_or_raises(spark):
    scripts = {
        f"l{i}": "".join(chr(0x4E00 + 9 * i + n) for n in range(9)) for i in range(60)
    }
    rows = [
        (generate_text(6_500, seed, letters), language)
        for language, letters in scripts.items()
        for seed in range(2)
    ]
    docs = make_df(spark, LABELLED_SCHEMA, [*rows, (generate_text(200_000, 0), "vast")])
    model = fit_language_model(docs)
    assert all(
        model.predict(text, 0.5)[::2] == (language, False)
        for text, language in [*rows, (generate_text(99, 1), "vast")]
    )
    with pytest.raises(ValueError, match="leaves no room"):
        fit_language_model(docs, bound=SampleBound(rows=1_000, text_bytes=100_000))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark, "score", "rejected")
    predictions = identify_languages(docs, model).toArrow()
    assert_preserves_edge_case_rows(predictions)
    actual = collect_by_doc_id(predictions, "lang_pred", "score", "rejected")
    assert actual[1] == actual[2] == actual[3] == ("und", 0, True)
    assert actual[4] == ("north", pytest.approx(1, abs=0.01), False)
    assert identify_languages(docs.limit(0), model).isEmpty()
    assert fit_language_model(make_df(spark, LABELLED_SCHEMA, [])).predict(
        "words", 0.5
    ) == ("und", 0, False)


def test_sample_is_bounded_balanced_and_not_dominated_by_duplicates(spark):
    rows = [(f"{i:0100}", "rare" if i < 100 else "common") for i in range(5_000)] + [
        ("copy", "common")
    ] * 5_000
    examples = make_df(spark, LABELLED_SCHEMA, rows)
    sample = collect_sorted_tuples(
        balanced_sample(examples, "lang", SampleBound(rows=1_000, text_bytes=10_000))
    )
    assert len(set(sample)) == len(sample) in (99, 100)
    assert 35 < sum(language == "rare" for _, language in sample) < 80
    assert (
        balanced_sample(
            examples, "lang", SampleBound(rows=7, text_bytes=10_000)
        ).count()
        == 7
    )


def test_join_sampled_labels_returns_balanced_sample(spark):
    docs = spark.range(10_000).toDF("doc_id")
    sampled = join_sampled_labels(
        docs, docs.withColumn("rare", F.col("doc_id") % 20 == 0), "rare", rows=400
    )
    assert dict(
        collect_sorted_tuples(sampled.groupBy("rare").count())
    ) == pytest.approx({False: 200, True: 200}, abs=30)
