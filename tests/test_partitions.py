"""Tests that large histories are processed in small partitions with unchanged results. All tickers and prices are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from barframe.operators.history import (
    clean_delta,
    deduplicate_and_upsert,
    deduplicate_bars,
    upsert_bars,
)
from barframe.operators.keyed import salted_join
from barframe.partitions import repartition_by_keys, estimate_partition_count
from barframe.plans.catalog import discover_queries
from barframe.plans.inputs import TABLE_SCHEMAS, load_stored_bars, table
from barframe.sources.bars_csv import BarsCsvTable, read_bars_csv
from barframe.streaming import tiers
from tests.samples import (
    NAN,
    make_bar_rows,
    day,
    make_df,
    max_partition_fraction,
    make_timestamp,
    split_size_conf,
    random_walk,
    count_shuffled_rows,
    session_settings,
    collect_task_metrics,
    collect_sorted_tuples,
)

QUERIES = discover_queries()
TICKERS = [f"T{i}.NS" for i in range(96)]
DAYS = 40
BAR_COUNT = len(TICKERS) * DAYS

# Number of steps in each query that buffer all of its bars in memory.
HEAVY_STEPS = {
    "merged_bars": 1,
    "exponential_averages": 2,
    "relative_strength_index": 2,
    "macd_lines": 2,
    "basket_breadth": 3,
    "holdings_momentum_exposure": 2,
    "tier_log_drift": 4,
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write a dataset where the first ticker is in every basket and each member has one correction and one new bar."""
    members = [(i % 3, ticker) for i, ticker in enumerate(TICKERS)] + [
        (1, TICKERS[0]),
        (2, TICKERS[0]),
    ]
    bars = [
        (basket_id, *bar)
        for seed, (basket_id, ticker) in enumerate(members)
        for bar in make_bar_rows(random_walk(DAYS, seed), ticker)
    ]
    deltas = [
        (
            basket_id,
            make_timestamp(DAYS),
            ticker,
            str(day(offset)),
            None,
            201.5,
            None,
            101.5,
            7,
        )
        for basket_id, ticker in members
        for offset in (3, DAYS)
    ]
    rows_by_table = {
        "price_history": [(row_id, *bar) for row_id, bar in enumerate(bars)],
        "price_delta": [(delta_id, *delta) for delta_id, delta in enumerate(deltas)],
        "basket_members": members,
        "tier_log": [(0, TICKERS[0], day(30), "Diamond Pick")],
        "holding_snapshots": [(0, 0, "holdings.csv", "T1", 2, 50.0, 100.0)],
    }
    data_dir = tmp_path_factory.mktemp("market")
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return data_dir


@pytest.fixture
def large_market(spark, market):
    """Yield the market directory with the split size reduced so the price history fills an entire input split."""
    with session_settings(
        spark, split_size_conf((market / "price_history.parquet").stat().st_size)
    ):
        yield str(market)


def count_rows_in_small_tasks(task_metrics):
    row_counts = (
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )
    return sum(row_count for row_count in row_counts if row_count < BAR_COUNT / 4)


def test_repartitioning_scales_with_input_size_and_skips_small_or_unknown_sizes(
    spark, large_market
):
    history_df = table(spark, large_market, "price_history")
    unknown_size_rdd = spark.sparkContext.range(3).map(lambda n: (n,))
    assert (
        estimate_partition_count(history_df.union(history_df))
        == 2 * estimate_partition_count(history_df)
        == 32
    )
    for df in (spark.range(3), unknown_size_rdd.toDF("id long")):
        assert repartition_by_keys(df, ["id"]) is df


def test_salted_join_distributes_skewed_key_despite_broadcast_hint(spark, large_market):
    members_df = make_df(
        spark,
        TABLE_SCHEMAS["basket_members"],
        [(basket_id, TICKERS[0]) for basket_id in range(200)],
    )
    bars_df = table(spark, large_market, "price_history").drop("basket_id")
    assert (
        max_partition_fraction(
            salted_join(
                members_df.hint("broadcast"), bars_df, ["ticker"], ["basket_id"]
            )
        )
        < 0.5
    )


def test_deduplicate_and_upsert_shuffles_once_and_matches_separate_steps(
    spark, large_market, tmp_path
):
    edge_case_keys = [
        (0, TICKERS[0], day(3)),
        (0, None, day(3)),
        (None, "A", day(3)),
        (0, "A", None),
    ]
    edge_case_bars = [
        (-1 - i, *key, NAN, 2.0, None, 1.0, 5) for i, key in enumerate(edge_case_keys)
    ]
    edge_case_deltas = [
        (
            -1,
            basket_id,
            make_timestamp(DAYS + 1),
            ticker,
            str(date),
            None,
            None,
            0.5,
            NAN,
            9,
        )
        for basket_id, ticker, date in edge_case_keys
    ]
    history_df, delta_df = (
        table(spark, large_market, name).union(
            make_df(spark, TABLE_SCHEMAS[name], rows * 2)
        )
        for name, rows in (
            ("price_history", edge_case_bars),
            ("price_delta", edge_case_deltas),
        )
    )
    updates_df = clean_delta(delta_df).accepted
    keys = ["basket_id", "ticker", "bar_date"]
    merged_df = deduplicate_and_upsert(history_df, updates_df, keys=keys)
    assert (
        count_shuffled_rows(
            collect_task_metrics(spark, tmp_path / "log", merged_df.collect)
        )
        < 1.5 * BAR_COUNT
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        upsert_bars(deduplicate_bars(history_df, keys), updates_df, keys=keys)
    )
