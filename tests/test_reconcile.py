"""Tests for table-to-file reconciliation."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barframe.jobs.reconcile import reconcile_table
from barframe.operators import reconcile
from barframe.sources.delimited import FileFormat, read_records
from barframe.sources.tables import VersionedTable
from tests.samples import (
    make_df,
    count_scanned_rows,
    count_shuffled_rows,
    collect_task_metrics,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sides(spark):
    schema = "`a.b` string, other string"
    return [
        make_df(spark, schema, [(value, None) for value in values])
        for values in ("abbcee", "cde")
    ]


@pytest.mark.parametrize(
    ("mode", "expected"), [("unique", "a"), ("distinct", "ab"), ("all", "abbe")]
)
def test_table_minus_file_supports_each_mode(sides, mode, expected):
    assert collect_sorted_tuples(reconcile.table_minus_file(*sides, mode)) == [
        (value, None) for value in expected
    ]


def test_count_differences_reports_mismatches_on_both_sides(sides):
    assert collect_sorted_tuples(reconcile.count_differences(*sides).drop("other")) == [
        ("a", 1, 0, 1, "table_only"),
        ("b", 2, 0, 2, "table_only"),
        ("d", 0, 1, 0, "file_only"),
        ("e", 2, 1, 1, "count_differs"),
    ]


def test_digests_detect_swapped_nulls_and_duplicate_pairs(spark):
    table_df = make_df(
        spark,
        "a string, b string",
        [("x", None), ("twice", ""), ("twice", ""), ("ab", "c"), ("same", None)],
    )
    file_df = make_df(
        spark, "a string, b string", [(None, "x"), ("a", "bc"), ("same", None)]
    )
    assert [
        df.count() for df in reconcile.filter_to_mismatched_buckets(table_df, file_df)
    ] == [4, 2]


def test_shuffles_only_rows_in_mismatched_buckets(spark, tmp_path):
    row_count = 1_000_000
    table_df = spark.range(row_count, numPartitions=1).select(
        F.col("id").cast("string")
    )
    file_df = table_df.filter(~F.col("id").isin("7", "99"))
    unmatched_rows = []
    task_metrics = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: unmatched_rows.extend(
            collect_sorted_tuples(reconcile.table_minus_file(table_df, file_df))
        ),
    )
    assert unmatched_rows == [("7",), ("99",)]
    assert (
        count_shuffled_rows(task_metrics)
        < 2 * reconcile.DIGEST_BUCKETS + 200
        < row_count / 5
    )


def test_fine_buckets_prune_rows_when_differences_exceed_bucket_count(spark):
    table_df = spark.range(50_000).select(
        F.col("id").cast("string"), F.lit(None).cast("string").alias("note")
    )
    file_df = table_df.filter("id % 200 != 0").union(table_df.filter("id % 1000 = 1"))
    candidate_dfs = reconcile.filter_to_mismatched_buckets(
        table_df, file_df, buckets=16
    )
    assert all(df.count() < 2_000 for df in candidate_dfs)
    assert collect_sorted_tuples(
        candidate_dfs[0].exceptAll(candidate_dfs[1])
    ) == collect_sorted_tuples(table_df.exceptAll(file_df))
    assert collect_sorted_tuples(
        candidate_dfs[1].exceptAll(candidate_dfs[0])
    ) == collect_sorted_tuples(file_df.exceptAll(table_df))


@pytest.mark.parametrize(("shift", "scans"), [(0, 1), (1, 1), (100, 2), (50_000, 1)])
def test_fine_digests_are_computed_only_when_they_prune_most_rows(
    spark, tmp_path, shift, scans
):
    table_df = spark.range(50_000)
    file_df = spark.range(shift, 50_000 + shift)
    scanned_row_count = count_scanned_rows(
        spark,
        tmp_path / "log",
        lambda: reconcile.filter_to_mismatched_buckets(table_df, file_df, buckets=16),
    )
    assert scanned_row_count // 100_000 == scans


def test_table_minus_file_handles_empty_inputs(spark):
    empty_df = spark.range(0)
    assert reconcile.table_minus_file(empty_df, empty_df).isEmpty()
    assert collect_sorted_tuples(
        reconcile.table_minus_file(spark.range(2), empty_df)
    ) == [(0,), (1,)]


def test_drill_down_preserves_row_counts_with_duplicate_lookup_keys(spark, sides):
    keys_df = make_df(spark, "`a.b` string", [("e",), ("e",)])
    assert collect_sorted_tuples(reconcile.drill_down(*sides, keys_df), "side") == [
        ("file",),
        ("table",),
        ("table",),
    ]


@pytest.mark.parametrize(
    "name", ["verdict", "side", "table_count", "table_surplus", "count"]
)
def test_input_column_sharing_result_column_name_is_preserved(sides, name):
    table_df, file_df = (df.toDF(name, "other") for df in sides)
    assert collect_sorted_tuples(
        reconcile.table_minus_file(table_df, file_df, "all"), name
    ) == [(value,) for value in "abbe"]
    assert collect_sorted_tuples(
        reconcile.count_differences(table_df, file_df, prefix="x_"), name
    ) == [(value,) for value in "abde"]
    assert collect_sorted_tuples(
        reconcile.drill_down(table_df, file_df, file_df.select(name), prefix="x_"), name
    ) == [(value,) for value in "ccdeee"]


def test_result_column_name_collision_raises(sides):
    table_df, file_df = (df.toDF("side", "verdict") for df in sides)
    with pytest.raises(ValueError, match="already has: verdict"):
        reconcile.count_differences(table_df, file_df)
    with pytest.raises(ValueError, match="already has: side"):
        reconcile.drill_down(table_df, file_df, table_df)


def test_trace_returns_rows_once_per_matching_request(sides):
    requests = [{"a.b": "a"}, {"a.b": "e"}, {"a.b": "a"}, {"a.b": "a", "other": ""}]
    assert collect_sorted_tuples(
        reconcile.trace_requests(*sides, requests, "all").drop("other")
    ) == [
        (1, "table", "a", True),
        (2, "file", "e", False),
        (2, "table", "e", False),
        (2, "table", "e", True),
        (3, "table", "a", True),
    ]


def test_reconcile_table_compares_only_columns_in_file_header(spark, tmp_path):
    schema = "id long, amount decimal(18,2), on date, not_exported string"
    rows = [(i, Decimal("5.1"), dt.date(2024, 1, i), "x") for i in (1, 2)]
    make_df(spark, schema, rows).createOrReplaceTempView("trades")
    (tmp_path / "trades.csv").write_text(
        "on,id,amount\n2024-01-01, 1 ,5.10\n2024-01-02,2,5.100\n1,2,3,4\n"
    )

    records_df = read_records(spark, str(tmp_path / "trades.csv"))
    output_dir = str(tmp_path / "out")
    unmatched_df, profile_df, _ = reconcile_table(
        records_df, FileFormat(), "trades", output_dir
    )

    assert collect_sorted_tuples(unmatched_df) == [("2024-01-02", "2", "5.10")]
    assert collect_sorted_tuples(profile_df.filter("column_name = 'amount'")) == [
        ("file", "amount", "string", 2, 2),
        ("table", "amount", "decimal(18,2)", 2, 2),
        ("unmatched", "amount", "string", 1, 1),
    ]
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{output_dir}/rejected_records").read(), "record"
    ) == [("1,2,3,4",)]
