"""Tests for joining to an ID list with the broadcast, Bloom filter and shuffle strategies."""

import pytest
from pyspark.sql import functions as F

from barframe.llm import frames, membership
from barframe.llm.membership import join_listed
from tests.samples import make_df, collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "filter_blocks"), [(1_000, 1_000), (0, 1_000), (0, 1), (0, 0)]
)
def test_all_strategies_match_native_join(
    spark, monkeypatch, how, broadcast_rows, filter_blocks
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(membership, "FILTER_BLOCKS", filter_blocks)
    ids = [None, None, *range(-200, 200), *[6] * 200]
    df = make_df(
        spark,
        "doc_id long, _block string, _words string",
        [(doc_id, "a", "b") for doc_id in ids],
    )
    lookup = make_df(
        spark,
        "doc_id int, mark int",
        [(doc_id, 1) for doc_id in (None, 6, *range(-90, 300, 3))],
    )
    actual = join_listed(df, lookup, "doc_id", how)
    expected = df.join(lookup, "doc_id", how)
    assert actual.columns == expected.columns
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(membership, "balanced_join", lambda left, *_: left)
    df = spark.range(200_000).toDF("doc_id")
    shuffle_input = join_listed(
        df, df.filter(F.col("doc_id") % 10 == 0), "doc_id", "left_semi"
    )
    assert 20_000 <= shuffle_input.count() < 20_000 + 0.015 * 180_000


def test_rejects_outer_join(spark):
    with pytest.raises(ValueError, match="left join"):
        join_listed(spark.range(1), spark.range(1), "id", "left")
