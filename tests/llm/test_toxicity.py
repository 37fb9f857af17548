"""Tests for the toxicity classifier chain. The abusive words and the labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barframe.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from barframe.llm.queries import table, toxicity_scores
from barframe.llm.toxicity import (
    Presence,
    cluster_flagged,
    fit_chain,
    fit_on_texts,
    score_toxicity,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import make_df, collect_sorted_tuples

EXAMPLES_SCHEMA = "text string, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def generate_examples(count):
    rng = random.Random(1)
    for seed in range(count):
        insult = int(rng.random() < 0.2)
        threat = int(rng.random() < 0.2)
        yield generate_text(
            30, seed
        ) + " zzoaf" * insult + " zzdoom" * threat, insult, threat, max(insult, threat)


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        *generate_examples(300),
        (None, 1, 1, 1),
        ("zzoaf", None, None, None),
        ("zzoaf alone", 1, None, 1),
    ]
    return fit_chain(make_df(spark, EXAMPLES_SCHEMA, rows), CATEGORIES)


def test_classifies_held_out_documents(spark, large_data):
    labelled_df = table(spark, large_data, "documents").join(
        table(spark, large_data, "labels"), "doc_id"
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    scored_df = score_toxicity(
        labelled_df.filter(is_held_out),
        fit_chain(labelled_df.filter(~is_held_out), ["toxic"]),
    )
    flag_rate_by_label = dict(
        collect_sorted_tuples(
            scored_df.groupBy("toxic").agg(F.avg(F.col("flagged").cast("int")))
        )
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.015


def test_query_classifies_unlabelled_documents(spark, large_data, tmp_path):
    docs_df = table(spark, large_data, "documents")
    labels_df = table(spark, large_data, "labels")
    is_held_out = F.col("doc_id") % 4 == 1
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter(~is_held_out).write.parquet(f"{tmp_path}/labels.parquet")

    scores_df = toxicity_scores(spark, str(tmp_path))
    assert scores_df.count() == docs_df.count()
    held_out_df = scores_df.join(labels_df.filter(is_held_out), "doc_id")
    flag_rate_by_label = dict(
        collect_sorted_tuples(
            held_out_df.groupBy("toxic").agg(F.avg(F.col("flagged").cast("int")))
        )
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.015


@pytest.mark.parametrize(
    ("column", "first_score"), [("threat", "p_threat"), ("text", "p_kind_1")]
)
def test_query_uses_provided_categories_and_handles_edge_case_rows(
    spark, tmp_path, column, first_score
):
    label_rows = [
        (None, 1, 1),
        (1, 1, 1),
        (5, None, 0),
        (5, None, 0),
        (6, 0, None),
        (99, 1, 1),
    ] * (column == "threat")
    make_edge_case_documents(spark, "toxic").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, f"doc_id long, {column} int, toxic int", label_rows).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores_df = toxicity_scores(spark, str(tmp_path))
    assert scores_df.columns[1] == first_score and collect_sorted_tuples(
        scores_df, "flagged"
    ) == [(False,)] * len(EDGE_CASE_ROWS)


def test_clustering_recovers_categories_from_binary_label():
    slurs = [("zzoaf", "zzclod", "zzdolt"), ("zzdoom", "zzmaim", "zzhurt")]
    category_ids = np.arange(600) % 4
    rng = random.Random(2)
    injected_words = [
        rng.sample(slurs[category_id], 2) if category_id < 2 else []
        for category_id in category_ids
    ]
    texts = pa.array(
        [
            " ".join([generate_text(20, seed), *words])
            for seed, words in enumerate(injected_words)
        ]
    )
    cluster_masks = {
        tuple(column) for column in cluster_flagged(texts, category_ids < 2, kinds=2).T
    }
    assert cluster_masks == {tuple(category_ids == 0), tuple(category_ids == 1)}


def test_predictions_match_dense_reference_implementation(chain):
    texts = [text for text, *_ in generate_examples(40)]
    for text, predicted in zip(texts, chain.predict(pa.array(texts))):
        active_buckets, expected = set(Presence.of(pa.array([text])).buckets), []
        for classifier in chain.links:
            features = [
                *(bucket in active_buckets for bucket in classifier.buckets),
                *expected,
                1,
            ]
            expected.append(1 / (1 + np.exp(-np.dot(features, classifier.weights))))
        assert predicted == pytest.approx(expected)


def test_chain_predicts_categories_and_uses_them_as_downstream_features(chain):
    predicted = (
        chain.predict(
            pa.array(
                ["some Zzoaf!", "zzdoom here", "plain words", LONG_TEXT + " zzdoom"]
            )
        )
        > 0.5
    )
    assert predicted.astype(int).tolist() == [
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
        [0, 1, 1],
    ]
    assert (chain.links[2].weights[-3:-1] > 0).all()


def test_sparsely_labelled_category_learns_from_upstream_classifier():
    texts = [
        generate_text(20, seed) + f" zzoaf{seed % 40}" * (seed % 2)
        for seed in range(1200)
    ]
    targets = np.array(
        [[seed % 2, seed % 2 if seed < 30 else np.nan] for seed in range(1200)]
    )
    chained_model, standalone_model = (
        fit_on_texts(pa.array(texts), labels, CATEGORIES[: labels.shape[1]])
        for labels in (targets, targets[:, 1:])
    )
    eval_texts = pa.array(["you zzoaf39", "you there"])
    assert np.diff(chained_model.predict(eval_texts)[:, -1]) < -0.5
    assert np.diff(standalone_model.predict(eval_texts)[:, -1]) == 0


def test_downstream_classifiers_train_on_out_of_fold_predictions():
    # The first classifier can only memorise these texts, so its out-of-fold predictions carry no signal for the second.
    texts = [f"zzword{i}" for i in range(60)] * 20
    targets = np.array([[i % 2] * 2 for i in range(60)] * 20, float)
    first_classifier, second_classifier = fit_on_texts(
        pa.array(texts), targets, CATEGORIES[:2]
    ).links
    assert len(first_classifier.buckets) == 30
    assert second_classifier.weights[-2] == pytest.approx(0, abs=0.02)


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 6)) * (rng.random((500, 6)) < 0.5)
    targets = rng.random(500) < sigmoid(features @ np.arange(-3, 3))
    weights = fit_logistic(SparseMatrix.from_dense(features), targets, np.full(6, 0.5))
    assert (
        np.abs(
            features.T @ (sigmoid(features @ weights) - targets) + 0.5 * weights
        ).max()
        < 0.2
    )


def test_handles_edge_case_rows_and_empty_tables(spark, chain):
    docs_df = make_edge_case_documents(spark, "flagged", "p_insult")
    scored_table = score_toxicity(docs_df, chain).toArrow()
    assert_preserves_edge_case_rows(scored_table)
    assert not any(scored_table["flagged"].to_pylist())
    assert [
        collect_by_doc_id(scored_table, "toxicity")[doc_id] for doc_id in (1, 2, 3)
    ] == [0, 0, 0]
    assert score_toxicity(docs_df.limit(0), chain).isEmpty()
    assert (
        score_toxicity(
            docs_df, fit_chain(make_df(spark, EXAMPLES_SCHEMA, []), CATEGORIES)
        )
        .filter("flagged")
        .isEmpty()
    )
