"""Tests for physical plan structure and partition balance under key skew."""

import re

import pytest
from pyspark.sql import functions as F
from barframe.operators.dimensions import (
    VersioningSpec,
    convert_to_type2,
    build_legacy_current_rows,
    with_validity,
)
from barframe.operators.holdings import get_latest_holdings
from barframe.operators.keyed import (
    balanced_join,
    null_safe_join,
    repeat_rows,
    salted_join,
)
from barframe.operators.reconcile import drill_down
from barframe.plans.catalog import discover_queries
from barframe.plans.inputs import load_stored_bars, table
from tests.samples import (
    make_df,
    max_partition_fraction,
    make_timestamp,
    count_scanned_rows,
    count_shuffled_rows,
    session_settings,
    collect_task_metrics,
    collect_sorted_tuples,
)

QUERIES = discover_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STATIC_PLAN_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def skewed_rows(spark):
    """Return a DataFrame with a unique ``id`` per row and ``key`` set to 0 in half of the rows."""
    return spark.range(40_000, numPartitions=8).withColumn(
        "key", F.col("id") % 2 * F.col("id")
    )


@pytest.mark.parametrize(
    "name", ["indicator_table", "latest_shortlist", "pick_performance_yearly"]
)
def test_series_queries_deduplicate_then_shuffle_once(spark, small_data, capsys, name):
    plan = capture_plan(QUERIES[name](spark, small_data), capsys)
    shuffle_keys = [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange (.*)", plan)
    ]
    assert shuffle_keys == [["ticker"], ["ticker", "bar_date"]]
    assert "partial_min_by" in plan
    assert plan.count("- Window ") <= 8
    assert not re.search("Python|Pandas|Arrow|Join", plan)


@pytest.mark.parametrize(
    "name",
    ["asof_picks", "basket_breadth", "current_shortlist", "portfolio_value_history"],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, small_data, capsys, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|NestedLoop",
            capture_plan(QUERIES[name](spark, small_data), capsys),
        )


def test_scans_prune_columns_and_push_down_date_filters(spark, small_data, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pruned_plan = capture_plan(QUERIES["macd_lines"](spark, small_data), capsys)
        filtered_plan = capture_plan(
            QUERIES["universe_bars_slice"](spark, small_data), capsys
        )
    assert (
        "ReadSchema: struct<row_id:bigint,ticker:string,bar_date:date,close_price:double>"
        in pruned_plan
    )
    assert (
        "GreaterThanOrEqual(bar_date,2024-01-02), LessThanOrEqual(bar_date,2024-12-31)"
        in filtered_plan
    )


@pytest.mark.parametrize(
    "name", ["history_csv_round_trip", "indicator_table", "reconcile_row_counts"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_data, capsys, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, small_data).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_data, capsys):
    plan = capture_plan(QUERIES["latest_backtest"](spark, small_data), capsys)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    skewed_df = skewed_rows(spark)
    lookup_df = spark.range(0, 40_000, 3).select(
        F.col("id").alias("key"), F.lit(1).alias("hit")
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
        expected_df = skewed_df.join(lookup_df, "key", how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(expected_df)
        assert max_partition_fraction(joined_df) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_distributes_duplicate_rows_with_null_key(spark, how):
    skewed_df = skewed_rows(spark).select(F.nullif("key", F.lit(0)).alias("key"))
    lookup_df = spark.range(0, 40_000, 3).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key"), F.lit(1).alias("hit")
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        joined_df = balanced_join(skewed_df, lookup_df, ["key"], how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            null_safe_join(skewed_df, lookup_df, ["key"], how)
        )
        assert max_partition_fraction(joined_df) < 0.35


def test_dimension_and_drill_down_joins_stay_balanced_without_aqe(spark):
    skewed_df = skewed_rows(spark).select("key")
    dimension_df = skewed_df.withColumns(
        {
            "start_date": F.current_date(),
            "end_date": F.current_date(),
            "is_current": F.lit(True),
        }
    )
    versions_df = make_df(
        spark,
        "key long, load_id long, load_timestamp timestamp_ntz",
        [(1, n, make_timestamp(n)) for n in range(2)],
    )
    spec = VersioningSpec(keys=("key",))
    with session_settings(spark, STATIC_PLAN_CONF):
        assert (
            max_partition_fraction(convert_to_type2(versions_df, dimension_df, spec))
            < 0.35
        )
        assert (
            max_partition_fraction(
                build_legacy_current_rows(versions_df, dimension_df, spec).where(
                    "is_current"
                )
            )
            < 0.35
        )
        assert (
            max_partition_fraction(drill_down(skewed_df, skewed_df, skewed_df)) < 0.35
        )


def test_get_latest_holdings_scans_input_at_most_twice(spark, tmp_path):
    columns = {
        "account_id": F.col("id") % 3,
        "file_name": F.col("id") % 5,
        "avg_cost": F.lit(1.0),
        "invested": F.lit(1.0),
    }
    spark.range(30_000).withColumns(columns).write.parquet(f"{tmp_path}/snapshots")
    snapshots_df = spark.read.parquet(f"{tmp_path}/snapshots")
    assert (
        count_scanned_rows(
            spark, tmp_path / "log", lambda: get_latest_holdings(snapshots_df)
        )
        < 2.01 * 30_000
    )


def test_asof_picks_has_no_shuffle_after_materialization(spark, small_data, capsys):
    assert "Exchange" not in capture_plan(
        QUERIES["asof_picks"](spark, small_data), capsys
    )


def test_staged_indicators_do_not_shuffle_bucketed_history(spark, small_data, tmp_path):
    staged_df = QUERIES["staged_indicator_table"](spark, small_data)
    task_metrics = collect_task_metrics(spark, tmp_path / "log", staged_df.collect)
    assert (
        count_shuffled_rows(task_metrics)
        <= 2 * table(spark, small_data, "price_delta").count()
        < staged_df.count() / 2
    )
    final_plan = (
        staged_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    plan_without_delta = re.sub(r"(?m)^ *:.*\n", "", final_plan)
    downstream_plan, _, history_scan_details = plan_without_delta.partition(
        "barframe_indicator_input_history"
    )
    assert "Window" in downstream_plan
    assert (
        "Exchange" not in downstream_plan and "Bucketed: true" in history_scan_details
    )


def test_aqe_splits_skewed_partition_in_null_safe_join(spark, capsys):
    padding = F.when(F.col("key") == 0, F.sha2(F.col("id").cast("string"), 512))
    skewed_df = skewed_rows(spark).withColumn("padding", padding)
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        joined_df = null_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in capture_plan(joined_df, capsys)


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(
            spark, "name string, times long", [("hot", 1005), ("one", 1), ("none", 0)]
        ),
        "times",
        10,
    )
    assert collect_sorted_tuples(repeated_df.groupBy("name").count()) == [
        ("hot", 1005),
        ("one", 1),
    ]
    assert max_partition_fraction(repeated_df) < 0.2


def test_validity_ranges_for_hot_key_are_computed_in_parallel(spark):
    load_timestamp = F.timestamp_seconds(F.col("id") * 600).cast("timestamp_ntz")
    versions_df = skewed_rows(spark).withColumn("load_timestamp", load_timestamp)
    with session_settings(spark, STATIC_PLAN_CONF):
        validity_df = with_validity(
            versions_df, VersioningSpec(keys=("key",), tie_break="id")
        ).where("key = 0")
        assert max_partition_fraction(validity_df.where("NOT is_current")) < 0.2
        assert collect_sorted_tuples(validity_df.where("is_current"), "id") == [
            (39_998,)
        ]
