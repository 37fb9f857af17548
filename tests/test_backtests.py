"""Tests for backtest outcomes, warm-up, metrics, shared-calendar replay and parameter sweeps."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from barframe.functions.layers import apply_layers
from barframe.operators import backtest, replay, sweeps
from barframe.rules import DIAMOND, NO_TIER, MomentumRules
from barframe.schemas import BARS_SCHEMA
from tests.comparison import assert_same_rows
from tests.samples import (
    make_bar_rows,
    make_bars_df,
    day,
    make_df,
    random_walk,
    collect_sorted_tuples,
)

PICKS_SCHEMA = "ticker string, tier string, pick_year int, peak_return_pct double"


def test_forward_peak_is_earliest_max_high_within_five_calendar_days(spark):
    highs_and_closes = {
        4: (150, 100),
        7: (103, 0),
        8: (None, None),
        9: (103, 200),
        10: (120, 100),
    }
    rows = [
        ("A", day(day_offset), 1, high, 1, close, 1)
        for day_offset, (high, close) in highs_and_closes.items()
    ]
    peaks_df = apply_layers(make_df(spark, BARS_SCHEMA, rows), backtest.forward_peak())
    assert collect_sorted_tuples(
        peaks_df, "bar_date", "peak_high", "peak_date", "peak_return_pct"
    ) == [
        (day(4), 103, day(7), 3),
        (day(7), 120, day(10), None),
        (day(8), 120, day(10), None),
        (day(9), 120, day(10), -40),
        (day(10), None, None, None),
    ]


def test_pick_with_null_return_counts_only_towards_total(spark):
    picks_df = make_df(
        spark,
        PICKS_SCHEMA,
        [
            *(
                ("A", "Silver Pick", 2024, return_pct)
                for return_pct in (4, 0, -2, None)
            ),
            ("B", "x", 1, None),
        ],
    )
    assert collect_sorted_tuples(
        backtest.compute_yearly_performance(picks_df), *backtest.PICK_METRIC_COLUMNS
    ) == [
        (1, 0, 0, 0, 0, 0, 0, None),
        (4, 1, 2, 25, 50, 4, -1, pytest.approx(2 / 3)),
    ]


def test_warm_up_requires_200_consecutive_closes_and_never_resets(spark):
    closes_with_gaps = random_walk(260, 1)
    closes_with_gaps[9] = closes_with_gaps[230] = None
    rows = (
        make_bar_rows(random_walk(200, 2), "JUST")
        + make_bar_rows(random_walk(199, 3), "SHORT")
        + make_bar_rows(closes_with_gaps, "GAPS")
        + make_bar_rows(range(10, 300), "NO OUTFLOW")
    )
    start_dates_df = backtest.get_backtest_start_dates(
        backtest.backtest_bars(make_df(spark, BARS_SCHEMA, rows))
    )
    assert collect_sorted_tuples(start_dates_df) == [
        ("GAPS", day(209), 50),
        ("JUST", day(199), 0),
    ]


def test_replay_forward_fills_last_bar_of_delisted_ticker(spark, caplog):
    listed_rows = [
        row for row in make_bar_rows(random_walk(206, 1), "LONG") if row[1] != day(202)
    ]
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        listed_rows + make_bar_rows([1, 2], "DELISTED") + make_bar_rows([1], "ONE BAR"),
    )
    with caplog.at_level(logging.INFO, "barframe"):
        picks_df = replay.replay_screen(bars_df)
    assert f"from {day(199)} to {day(205)}" in caplog.text
    assert collect_sorted_tuples(
        picks_df.filter("ticker <> 'LONG'"),
        "ticker",
        "pick_date",
        "bar_date",
        "peak_high",
    ) == [
        ("DELISTED", day(day_offset), day(1), None)
        for day_offset in (199, 200, 201, 203, 204, 205)
    ]


def test_far_future_outlier_bar_adds_only_one_calendar_date(spark):
    outlier_row = ("STRAY", dt.date(9000, 1, 1), 1, 1, 1, 1, 1)
    picks_df = replay.replay_screen(
        make_df(
            spark,
            BARS_SCHEMA,
            [
                *make_bar_rows(random_walk(200, 1)),
                *make_bar_rows([1, 2], "OLD"),
                outlier_row,
            ],
        )
    )
    assert collect_sorted_tuples(picks_df.filter("ticker = 'OLD'"), "pick_date") == [
        (day(199),),
        (dt.date(9000, 1, 1),),
    ]


def test_replay_is_empty_when_no_ticker_completes_warm_up(spark):
    assert backtest.compute_performance_by_tier_and_ticker(
        replay.replay_screen(make_bars_df(spark, [1, 2, 3]))
    ).isEmpty()


def test_compound_returns_handles_zero_and_negative_growth_factors(spark):
    rows = [
        (day(day_offset), "Golden Pick", return_pct)
        for day_offset, return_pct in enumerate([100, None, -150, -100])
    ]
    daily_returns_df = replay.compute_daily_returns(
        make_df(spark, "pick_date date, tier string, peak_return_pct double", rows)
    )
    growth_rows = collect_sorted_tuples(
        replay.compound_returns(daily_returns_df), "tier", "pick_date", "growth"
    )
    assert [growth for _, _, growth in growth_rows] == [
        1,
        1,
        1,
        1,
        2,
        2,
        -1,
        0,
        1,
        1,
        1,
        1,
    ]


def test_threshold_sweep_matches_backtest_with_same_thresholds(spark):
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        make_bar_rows(random_walk(500, 7)) + make_bar_rows(random_walk(400, 8), "B"),
    )
    sweep_df = sweeps.sweep_thresholds(backtest.backtest_bars(bars_df)).filter(
        "rsi_min = 60 AND williams_min = -30"
    )
    picks_df = backtest.get_historical_picks(
        backtest.backtest_bars(bars_df, rules=MomentumRules(60, -30))
    )
    assert_same_rows(
        sweep_df.drop("rsi_min", "williams_min"),
        backtest.compute_performance(picks_df, ["tier"]),
    )


def short_backtest(spark):
    """Build backtest bars with picks on Monday, Tuesday (null close) and Friday, and a non-pick on Wednesday."""
    schema = "ticker string, start_date date, bar_date date, tier string, williams_r double, close_price double"
    values = [
        (0, DIAMOND, -5, 100),
        (1, DIAMOND, -20, None),
        (2, NO_TIER, 0, 90),
        (4, DIAMOND, 0, 1),
    ]
    bars_df = make_df(
        spark,
        schema,
        [("A", day(-1), day(day_offset), *rest) for day_offset, *rest in values],
    )
    return bars_df.withColumn("high_price", F.lit(110.0))


def test_holding_period_totals_include_picks_without_outcome(spark):
    assert collect_sorted_tuples(
        sweeps.sweep_holding_periods(short_backtest(spark), (1, 3))
    ) == [
        (1, DIAMOND, 3, 1, 0, 10, None),
        (3, DIAMOND, 3, 1, 0, 10, -10),
    ]


def test_overbought_comparison_ignores_missing_closes(spark):
    assert collect_sorted_tuples(
        sweeps.compare_overbought_picks(short_backtest(spark))
    ) == [
        (DIAMOND, False, 1, None, None, None, None),
        (DIAMOND, True, 2, None, None, 100, -10),
    ]


def test_walk_forward_trains_only_on_picks_with_known_outcomes(spark):
    def make_pick_rows(count, date, rsi, return_pct):
        return [("A", DIAMOND, date.year, return_pct, date, rsi)] * count

    mid_year_date = dt.date(2022, 7, 1)
    rows = (
        make_pick_rows(5, mid_year_date, 56, -1)
        + make_pick_rows(10, mid_year_date, 66, 1)
        + make_pick_rows(30, dt.date(2022, 12, 27), 66, -1)
        + make_pick_rows(2, dt.date(2023, 3, 1), 61, 1)
        + make_pick_rows(1, dt.date(2025, 3, 1), 55, 1)
    )
    result_df = sweeps.walk_forward_rsi_floor(
        make_df(spark, f"{PICKS_SCHEMA}, bar_date date, rsi double", rows)
    )
    assert collect_sorted_tuples(result_df) == [
        ("A", 2022, 55, 0, 0, 45, 10),
        ("A", 2023, 60, 10, 10, 2, 2),
        ("A", 2025, 60, 42, 12, 0, 0),
    ]
