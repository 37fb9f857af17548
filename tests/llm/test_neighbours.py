"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barframe.llm import check_sql, queries
from barframe.llm.neighbours import find_nearest_neighbours
from barframe.llm.tiles import VectorBlock, TopKSearch, search_block
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import INTERNAL_COLUMN_NAMES
from tests.samples import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(query_rows, rows, k):
    for query_id, query in query_rows:
        candidates = [
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        scored = [
            (-np.dot(query, v) / (np.linalg.norm(query) * np.linalg.norm(v)), i)
            for i, v in candidates
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        )


def assert_neighbours_match(actual, expected):
    actual, expected = sorted(map(tuple, actual.collect())), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize("block_values", [300, 1_000_000])
def test_full_recall_for_duplicates_and_vectors_within_quantization_error(
    spark, block_values
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(450, 12))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-3 * rng.normal(size=(150, 12))
    rows = list(enumerate(vectors.tolist()))
    actual = find_nearest_neighbours(
        make_df(spark, VECTORS_SCHEMA, rows),
        make_df(spark, VECTORS_SCHEMA, rows[::7]),
        5,
        block_values,
    )
    assert_neighbours_match(actual, brute_force_search(rows[::7], rows, 5))


@pytest.mark.parametrize("dimensions", [3, 64, 1100])
def test_tiled_search_returns_exact_neighbours(dimensions):
    vectors = np.random.default_rng(2).standard_t(3, size=(5000, dimensions))
    ids = np.arange(5000)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected_ids = np.argsort(-unit_vectors[:300] @ unit_vectors.T)[:, 1:6]
    actual = sorted(
        (query_index, i)
        for query_index, i, _ in search_block(ids[:300], vectors[:300], ids, vectors, 5)
    )
    assert actual == sorted(
        (query_index, i)
        for query_index, row in enumerate(expected_ids.tolist())
        for i in row
    )


def test_error_bounds_avoid_nearly_all_recomputation():
    vectors = np.random.default_rng(3).normal(size=(20_000, 64))
    ids = np.arange(20_000)
    search = TopKSearch(VectorBlock(ids[:100], vectors[:100]), 5)
    for tile_ids in np.split(ids, 10):
        search.meet(VectorBlock(tile_ids, vectors[tile_ids]))
    assert 500 <= search.recomputed < 0.002 * 100 * 20_000


def test_handles_edge_case_rows(spark):
    valid_rows = [
        *[(1, [1.0, 0.0])] * 7,
        (2, [1.0, 0.0]),
        (2, [0.0, 3.0]),
        (-3, [-1.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    valid_rows += [(5, [1.0] * 50_000), (6, [-2.0] * 50_000)]
    invalid_rows = [
        (None, [1.0, 0.0]),
        (7, None),
        (8, []),
        (9, [0.0, -0.0]),
        (10, [1.0, None]),
    ]
    invalid_rows += [(11, [1.0, math.nan]), (12, [-math.inf, 1.0])]
    conflicting_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, "score", "rank", "query_row", "dimensions"],
        F.lit("mine"),
    )
    vectors = make_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows).withColumns(
        conflicting_columns
    )
    assert_neighbours_match(
        find_nearest_neighbours(vectors, vectors, 2),
        brute_force_search(valid_rows, valid_rows, 2),
    )


def test_cosine_similarity_is_stable_for_extreme_magnitudes(spark):
    vectors = make_df(spark, VECTORS_SCHEMA, [(1, [3e300, 4e300]), (2, [3e-300, 0.0])])
    assert_neighbours_match(
        find_nearest_neighbours(vectors, vectors, 5), [(1, 1, 2, 0.6), (2, 1, 1, 0.6)]
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        find_nearest_neighbours(non_empty, empty, 5).isEmpty()
        and find_nearest_neighbours(empty, non_empty, 5).isEmpty()
    )


def test_query_matches_reference_sql(spark, large_data):
    assert_same_rows(
        queries.nearest_embeddings(spark, large_data),
        run_sql(check_sql.NEAREST_EMBEDDINGS, large_data),
    )
