"""Tests that validate sketches and fitted models against exact results and held-out outcomes."""

import datetime as dt
import logging
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barframe.operators import distributions, models
from barframe.operators.backtest import backtest_bars
from barframe.plans.backtests.queries import pick_return_quantiles
from barframe.plans.catalog import load_reference_sql
from barframe.plans.indicators.queries import indicator_quantiles
from barframe.plans.tier_log.queries import tier_steady_state, weekly_distinct_picks
from barframe.rules import TIERS
from barframe.schemas import BARS_SCHEMA, TIER_LOG_SCHEMA
from tests.comparison import run_sql
from tests.samples import (
    make_bar_rows,
    make_bars_df,
    day,
    make_df,
    max_partition_fraction,
    random_walk,
    collect_sorted_tuples,
)


def compute_exact_result(query_name, data_dir):
    return run_sql(load_reference_sql(query_name), data_dir).to_pandas()


def assert_close_in_rank(values, estimates):
    sorted_values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + 0.005) * len(sorted_values)) + 1, len(sorted_values)
        )
        assert (
            sorted_values[min_rank - 1] - 1e-6
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-6
        )


def area_under_roc(labels, probabilities):
    ranks = probabilities.rank()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_quantiles_stay_within_rank_tolerance_after_merging_sketches(spark):
    rng = random.Random(1)
    values = [rng.choice([0.0, rng.paretovariate(1)]) for _ in range(60_000)]
    df = make_df(
        spark,
        "key int, value double",
        [*((1, value) for value in values), (2, 7), (2, None), (3, None)],
    )
    large_group, single_value_group = collect_sorted_tuples(
        distributions.compute_quantiles(
            df.repartition(40), ["key"], "value", (5, 50, 95), "count"
        )
    )
    assert single_value_group == (2, 1, 7, 7, 7)
    assert_close_in_rank(values, dict(zip((0.05, 0.5, 0.95), large_group[2:])))


def test_weekly_distinct_picks(spark, medium_data):
    picks_pdf = compute_exact_result("tier_records", medium_data).query(
        "tier != 'None'"
    )
    picks_pdf["week"] = [
        date - dt.timedelta(days=date.weekday()) for date in picks_pdf.bar_date
    ]
    result = collect_sorted_tuples(weekly_distinct_picks(spark, medium_data))
    assert [row[:3] for row in result] == [
        (*key, len(group)) for key, group in picks_pdf.groupby(["tier", "week"])
    ]
    for tier, week, _, weekly_count, cumulative_count in result:
        tier_pdf = picks_pdf[picks_pdf.tier == tier]
        assert weekly_count == pytest.approx(
            tier_pdf[tier_pdf.week == week].ticker.nunique(), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            tier_pdf[tier_pdf.week <= week].ticker.nunique(), rel=0.05, abs=2
        )


def test_weekly_distinct_estimates_stay_within_tolerance_at_high_cardinality(spark):
    week_boundary_rows = [
        (0, f"T{i + 20_000 * day_offset}", day(6 + day_offset), "odd")
        for day_offset in (0, 1)
        for i in range(50_000)
    ]
    estimates_df = distributions.estimate_weekly_distinct_tickers(
        make_df(spark, TIER_LOG_SCHEMA, [*week_boundary_rows, (0, "", day(0), "other")])
    )
    first_week, second_week, empty_ticker_row = collect_sorted_tuples(
        estimates_df, "tier", "week_start", "week_tickers", "tickers_so_far"
    )
    assert first_week[2:] + second_week[2:] == pytest.approx(
        (50_000, 50_000, 50_000, 70_000), rel=0.05
    )
    assert (first_week[1], second_week[1], empty_ticker_row) == (
        day(0),
        day(7),
        ("other", day(0), 1, 1),
    )


def test_regression_without_unique_solution_returns_nulls(spark):
    rng = random.Random(2)
    points = [[rng.uniform(-90, 90) for _ in range(4)] for _ in range(30)]
    rows = [
        *(("collinear", a, 0.3 * a - 0.7 * c + 1, c, y) for a, _, c, y in points),
        *(("constant input", 100, b, c, y) for _, b, c, y in points),
        *(("constant return", a, b, c, 2) for a, b, c, _ in points),
        *(("few", *point) for point in points[:3]),
        ("few", None, 1, 1, 1),
    ]
    picks_df = make_df(
        spark,
        "tier string, rsi double, williams_r double, cci double, peak_return_pct double",
        rows,
    )
    assert collect_sorted_tuples(models.regress_returns(picks_df)) == [
        ("collinear", 30, *[None] * 5),
        ("constant input", 30, *[None] * 5),
        ("constant return", 30, 2, 0, 0, 0, None),
        ("few", 3, *[None] * 5),
    ]


def test_steady_state_query_returns_stationary_distribution(spark, small_data):
    steady_state_pdf = (
        tier_steady_state(spark, small_data)
        .toPandas()
        .set_index(["ticker", "tier"])
        .iloc[:, 0]
        .unstack()[list(TIERS)]
    )
    records_pdf = compute_exact_result("tier_records", small_data).sort_values(
        "bar_date"
    )
    assert set(steady_state_pdf.index) == set(records_pdf.ticker)
    for ticker, tier_history in records_pdf.groupby("ticker").tier:
        transition_counts = (
            pd.crosstab(tier_history.shift(), tier_history)
            .reindex(index=TIERS, columns=TIERS, fill_value=0)
            .to_numpy()
            + 1
        )
        probabilities = steady_state_pdf.loc[ticker].to_numpy()
        assert probabilities @ (
            transition_counts / transition_counts.sum(axis=1, keepdims=True)
        ) == pytest.approx(probabilities)
        assert probabilities.sum() == pytest.approx(1)


def test_predictions_are_independent_of_future_bars_and_row_order(spark):
    closes = random_walk(900, 3)
    closes[620] = None

    def collect_predictions(rows):
        predictions_df = models.predict_wins(
            backtest_bars(make_df(spark, BARS_SCHEMA, rows)), day(600)
        )
        return collect_sorted_tuples(
            predictions_df.where(F.col("bar_date") < day(700)),
            "bar_date",
            "probability",
        )

    baseline = collect_predictions(make_bar_rows(closes))
    assert baseline and all(0 < probability < 1 for _, probability in baseline)
    assert (
        collect_predictions(make_bar_rows([*closes[:700], *random_walk(200, 4)])[::-1])
        == baseline
    )


def test_probability_is_one_half_without_training_data(spark):
    predictions_df = models.predict_upgrades(
        backtest_bars(make_bars_df(spark, random_walk(260, 5))), day(0)
    )
    assert set(collect_sorted_tuples(predictions_df, "probability")) == {(0.5,)}


def test_clustering_is_independent_of_partition_count(spark):
    points = (
        np.random.default_rng(0).normal(size=(4_000, 2))
        + [[0, 0], [0, 4], [4, 0], [4, 4]] * 1_000
    )
    profiles_df = make_df(
        spark,
        "ticker string, a double, b double",
        [(f"T{i}", *point) for i, point in enumerate(points)],
    )
    multi_partition_df, single_partition_df = (
        models.cluster_tickers(profiles_df.repartition(num_partitions), ["a", "b"])
        for num_partitions in (8, 1)
    )
    assert max_partition_fraction(multi_partition_df) <= 0.51 and collect_sorted_tuples(
        multi_partition_df
    ) == collect_sorted_tuples(single_partition_df)
    assert all(
        900 < size < 1_100
        for _, size in collect_sorted_tuples(
            multi_partition_df.groupBy("cluster_id").count()
        )
    )


@pytest.mark.parametrize(
    ("values", "groups"),
    [([], 0), ([5, 5], 1), ([1, 1, 2, 9], 3), ([*[0] * 50, 1, 2, 1e6], 4)],
)
def test_few_distinct_points_get_one_cluster_each(spark, values, groups):
    rows = [(f"T{i}", value, 1) for i, value in enumerate(values)]
    clustered_df = models.cluster_tickers(
        make_df(spark, "ticker string, a double, b double", rows), ["a", "b"]
    )
    assert set(collect_sorted_tuples(clustered_df, "cluster_id")) == {
        (cluster_id,) for cluster_id in range(groups)
    }
