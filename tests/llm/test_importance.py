"""Tests for importance weights and Gumbel top-k resampling."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barframe.llm.frames import uniform_hash
from barframe.llm.importance import (
    count_ngrams,
    fit_log_ratios,
    resample,
    with_log_weights,
)
from barframe.llm.queries import importance_sample, table
from tests.llm.samples import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)
from tests.samples import collect_sorted_tuples


def ngrams(text):
    tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_equal_log_ratio_of_smoothed_models(spark):
    texts = ["a good text, é", "a good text", "BAD!! BAD!! a", "bad"]
    num_buckets = 1 << 20
    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs = documents(spark, texts)
    weights = collect_by_doc_id(
        with_log_weights(
            docs, fit_log_ratios(docs.filter("doc_id < 2"), docs, num_buckets)
        ),
        "log_weight",
    )
    assert weights == pytest.approx(
        {doc_id: sum(map(log_ratio, ngrams(text))) for doc_id, text in enumerate(texts)}
    )


def test_sample_depends_on_weights_and_seed_but_not_partitioning(spark):
    log_weight = F.col("doc_id") % 2 * math.log(3)
    weighted = (
        spark.range(100_000)
        .toDF("doc_id")
        .withColumns({"log_weight": log_weight, "n_ngrams": F.lit(1)})
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(resample(df, 0.02, seed).filter("kept"), "doc_id")
        for df, seed in ((weighted, 0), (weighted.repartition(3), 0), (weighted, 1))
    )
    assert len(baseline) == 2000 and baseline == repartitioned != reseeded
    assert np.mean(np.array(baseline) % 2) == pytest.approx(0.75, abs=0.03)


def test_query_samples_high_quality_documents_first(spark, medium_data):
    labels = table(spark, medium_data, "labels")
    sampled = importance_sample(spark, medium_data)
    assert collect_sorted_tuples(sampled, "draw") == [
        (rank,) for rank in range(table(spark, medium_data, "documents").count())
    ]
    selection_rate = dict(
        collect_sorted_tuples(
            sampled.join(labels, "doc_id")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert selection_rate[1] > 0.95 and selection_rate[0] < 0.25


def test_held_out_low_quality_documents_get_lower_weights(spark, large_data):
    docs = table(spark, large_data, "documents").join(
        table(spark, large_data, "labels"), "doc_id", "left"
    )
    held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    weighted = with_log_weights(
        docs.filter(held_out),
        fit_log_ratios(docs.filter(~held_out).filter("quality = 1"), docs),
    )
    quality, weights = np.array(
        collect_sorted_tuples(
            weighted.dropna(subset="quality"), "quality", "log_weight"
        )
    ).T
    assert np.mean(weights[quality == 1][:, None] > weights[quality == 0]) > 0.95


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark, "log_weight", "draw", "kept")
    log_ratios = fit_log_ratios(docs.limit(0), docs)
    sampled = resample(with_log_weights(docs, log_ratios), 7 / 11).toArrow()
    assert not log_ratios.any()
    assert_preserves_edge_case_rows(sampled)
    assert sorted(sampled["draw"].to_pylist()) == list(range(11))
    assert all(row["kept"] == (row["n_ngrams"] > 0) for row in sampled.to_pylist())
    assert collect_by_doc_id(sampled, "n_ngrams")[4] == 439_999 and count_ngrams(
        docs
    ).sum() == sum(sampled["n_ngrams"].to_pylist())
    assert resample(with_log_weights(docs.limit(0), log_ratios), 0.5).isEmpty()


def test_resample_selects_top_k_by_log_weight_plus_gumbel_noise(spark):
    columns = {
        "n_ngrams": F.col("doc_id") % 9,
        "log_weight": F.sin("doc_id"),
        "u": uniform_hash(F.lit(3), "doc_id"),
    }
    weighted = spark.range(200).toDF("doc_id").withColumns(columns)
    ranked_rows = sorted(
        weighted.collect(),
        key=lambda row: (not row.n_ngrams, math.log(-math.log(row.u)) - row.log_weight),
    )
    expected = [(rank, row.doc_id, rank < 50) for rank, row in enumerate(ranked_rows)]
    assert (
        collect_sorted_tuples(
            resample(weighted, 0.25, seed=3), "draw", "doc_id", "kept"
        )
        == expected
    )
