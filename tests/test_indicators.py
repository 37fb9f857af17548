"""Tests for indicators against hand-computed values and a bar-by-bar reference implementation."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barframe.functions import indicators
from barframe.functions.layers import apply_layers
from barframe.functions.series import SeriesSpec
from barframe.functions.smoothing import exponential_average
from barframe.schemas import BARS_SCHEMA
from tests.comparison import assert_same_rows
from tests.samples import (
    make_bar_rows,
    make_bars_df,
    day,
    make_df,
    random_walk,
    collect_series,
    collect_sorted_tuples,
)


def reference_ema(values, weight):
    """Compute the exponential moving average iteratively in plain Python."""
    average, decay, averages = None, 1.0, []
    for value in values:
        decay *= 1 - weight
        if value is not None:
            average = (
                value
                if average is None
                else (decay * average + weight * value) / (decay + weight)
            )
            decay = 1.0
        averages.append(average)
    return averages


def compute_spark_ema(spark, closes, weight):
    return collect_series(
        apply_layers(
            make_bars_df(spark, closes),
            exponential_average("ema", F.col("close_price"), weight),
        ),
        "ema",
    )


def test_ema_starts_at_first_non_null_value_and_decays_over_gaps(spark):
    assert compute_spark_ema(spark, [10, 20, 30], 0.25) == pytest.approx(
        [10, 12.5, 16.875]
    )
    assert compute_spark_ema(spark, [None, 10, None, 23], 0.25) == pytest.approx(
        [None, 10, 10, 14]
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=300),
    st.sampled_from([0.01, 0.5, 0.999]),
)
def test_ema_matches_reference(spark, closes, weight):
    assert compute_spark_ema(spark, closes, weight) == pytest.approx(
        reference_ema(closes, weight), abs=1e-7
    )


@pytest.mark.parametrize("weight", [0.0005, 2 / 13, 0.9])
def test_ema_matches_reference_across_many_blocks_and_long_gaps(spark, weight):
    closes = [
        *random_walk(3000, 1, null_share=0.1),
        *[None] * 5000,
        *random_walk(3000, 2, null_share=0.9),
    ]
    assert compute_spark_ema(spark, closes, weight) == pytest.approx(
        reference_ema(closes, weight), rel=1e-11
    )


@pytest.mark.parametrize("weight", [0, 1, -0.1])
def test_ema_rejects_out_of_range_weights(spark, weight):
    with pytest.raises(ValueError, match="weight"):
        exponential_average("ema", F.col("close_price"), weight)


def test_macd_and_rsi_match_reference_over_long_history(spark):
    closes = [None, None, *random_walk(6000, 3, null_share=0.05)]
    result_pdf = (
        apply_layers(make_bars_df(spark, closes), indicators.macd(), indicators.rsi())
        .toPandas()
        .sort_values("bar_date")
    )

    expected_macd = [
        fast and fast - slow
        for fast, slow in zip(
            reference_ema(closes, 2 / 13), reference_ema(closes, 2 / 27)
        )
    ]
    changes = [
        None,
        *(
            current and previous and current - previous
            for previous, current in zip(closes, closes[1:])
        ),
    ]
    gains = reference_ema([change and max(change, 0) for change in changes], 1 / 14)
    losses = reference_ema([change and max(-change, 0) for change in changes], 1 / 14)
    assert result_pdf.macd_signal[:2].isna().all()
    assert list(result_pdf.macd[2:]) == pytest.approx(expected_macd[2:], abs=1e-10)
    assert list(result_pdf.macd_signal[2:]) == pytest.approx(
        reference_ema(expected_macd, 0.2)[2:], abs=1e-10
    )
    assert list(result_pdf.rsi[30:]) == pytest.approx(
        [100 * gain / (gain + loss) for gain, loss in zip(gains[30:], losses[30:])]
    )


def test_sma_requires_full_window_of_non_null_closes(spark):
    closes = [*range(1, 21), None, *[5] * 20]
    expected = [*[None] * 19, 10.5, *[None] * 20, 5]
    assert (
        collect_series(
            apply_layers(make_bars_df(spark, closes), indicators.sma([20])), "sma20"
        )
        == expected
    )


def test_sma_is_unaffected_by_outlier_outside_window(spark):
    assert collect_series(
        apply_layers(make_bars_df(spark, [1e300, 1, 2, 3]), indicators.sma([2])), "sma2"
    )[2:] == [1.5, 2.5]


def test_strictly_increasing_prices_yield_rsi_100_and_null_mfi(spark):
    result_df = apply_layers(
        make_bars_df(spark, range(1, 31)), indicators.rsi(), indicators.mfi()
    )
    assert (
        collect_sorted_tuples(result_df, "rsi", "mfi")
        == [(None, None)] * 14 + [(100, None)] * 16
    )


def test_strictly_decreasing_prices_yield_zero_rsi_and_mfi(spark):
    result_df = apply_layers(
        make_bars_df(spark, range(40, 25, -1)), indicators.rsi(), indicators.mfi()
    )
    assert collect_sorted_tuples(result_df, "rsi", "mfi") == [(None, None)] * 13 + [
        (None, 0),
        (0, 0),
    ]


def test_constant_prices_yield_nulls_and_exact_zeros(spark):
    result_df = apply_layers(
        make_bars_df(spark, [100.1] * 30, spread=0), indicators.all_indicators()
    )
    values = collect_sorted_tuples(
        result_df,
        "rsi",
        "williams_r",
        "mfi",
        "cci",
        "macd",
        "macd_signal",
        "ad_line",
        "obv",
    )
    assert set(values) == {(None, None, None, None, 0, 0, 0, 100)}


def test_williams_r_measures_close_relative_to_high_low_range(spark):
    result_df = apply_layers(
        make_bars_df(spark, [109, 91, *[100] * 11, 105]), indicators.williams_r()
    )
    assert collect_series(result_df, "williams_r") == [*[None] * 13, -25]


def test_cci_uses_deviation_from_current_window_mean(spark):
    result_df = apply_layers(
        make_bars_df(spark, [*range(1, 21), None]), indicators.cci()
    )
    assert collect_series(result_df, "cci") == pytest.approx(
        [*[None] * 19, 9.5 / 0.075, None]
    )


@pytest.mark.parametrize(
    ("volumes", "from_volume", "from_zero"),
    [
        ([100, 200, 300, 400], [100, 300, 300, -100], [0, 200, 200, -200]),
        ([100, 200, None, 400], [100, 300, 300, -100], [0, 200, 200, -200]),
        ([100, None, 300, 400], [100, None, None, None], [0, None, None, None]),
        ([None, 200, 300, 400], [None, None, None, None], [0, 200, 200, -200]),
    ],
)
def test_obv_propagates_null_only_from_contributing_volumes(
    spark, volumes, from_volume, from_zero
):
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        [
            (*row[:-1], volume)
            for row, volume in zip(make_bar_rows([10, 11, 11, 9]), volumes)
        ],
    )
    result_df = apply_layers(
        bars_df, indicators.obv(), indicators.obv("zero", "from_zero")
    )
    assert (
        collect_series(result_df, "obv"),
        collect_series(result_df, "from_zero"),
    ) == (from_volume, from_zero)


def test_ad_line_skips_bars_without_range_or_volume(spark):
    values = [
        (10, 0, 10, 100),
        (10, 0, 0, None),
        (5, 5, 5, 70),
        (None, 0, 3, 70),
        (10, 0, 2.5, 40),
    ]
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        [("A", day(offset), 1, *row) for offset, row in enumerate(values)],
    )
    assert collect_series(apply_layers(bars_df, indicators.ad_line()), "ad_line") == [
        100,
        None,
        100,
        100,
        80,
    ]


def test_volume_surge_threshold_is_exclusive_even_for_large_volumes(spark):
    large_volume = 2**61
    volumes = [
        large_volume,
        3 * large_volume,
        large_volume,
        3 * large_volume + 1,
        None,
        5,
    ]
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        [
            {"ticker": "A", "bar_date": day(offset), "volume": volume}
            for offset, volume in enumerate(volumes)
        ],
    )
    assert collect_series(
        apply_layers(bars_df, indicators.volume_surge(2)), "is_surge"
    ) == [False, False, False, True, False, False]


def test_price_overflow_yields_nulls_instead_of_errors(spark):
    result_df = apply_layers(
        make_bars_df(spark, [1.7e308, -1.7e308] * 15), indicators.all_indicators()
    )
    values = [
        value
        for row in collect_sorted_tuples(result_df, *indicators.INDICATORS)
        for value in row
    ]
    assert all(value is None or math.isfinite(value) for value in values)


def test_indicators_ignore_row_order_other_tickers_and_future_bars(spark):
    target_rows = make_bar_rows(random_walk(300, 4, null_share=0.003))
    other_rows = make_bar_rows(random_walk(280, 5), ticker="aaa.ns")
    expected_df = apply_layers(
        make_df(spark, BARS_SCHEMA, target_rows[:250]), indicators.all_indicators()
    )
    combined_df = apply_layers(
        make_df(spark, BARS_SCHEMA, (target_rows + other_rows)[::-1]).repartition(5),
        indicators.all_indicators(),
    )
    assert_same_rows(
        combined_df.where(
            (F.col("ticker") == "AAA.NS") & (F.col("bar_date") < day(250))
        ),
        expected_df,
    )


def test_series_spec_supports_custom_key_and_date_columns(spark):
    rows = [(1, b, day(close), close) for b in (1, 2) for close in (1, 3)]
    df = make_df(spark, "a int, b int, on date, close_price double", rows)
    result_df = apply_layers(
        df, indicators.sma([2], SeriesSpec(keys=("a", "b"), date="on"))
    )
    assert collect_sorted_tuples(result_df, "b", "sma2") == [
        (1, None),
        (1, 2),
        (2, None),
        (2, 2),
    ]
