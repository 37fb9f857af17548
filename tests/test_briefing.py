"""Tests for the briefing, its screening rules and the LLM steps. Model responses are stubbed."""

import time

import pytest

from barframe.operators import briefing, commentary
from barframe.plans.holdings.queries import holding_news_commentary, portfolio_report
from barframe.rules import (
    DIAMOND,
    GOLDEN,
    NO_TIER,
    PICK_METRICS,
    SIGNAL_METRICS,
    SILVER,
)
from barframe.schemas import BACKTEST_LOG_SCHEMA, INDICATOR_LOG_SCHEMA, TIER_LOG_SCHEMA
from tests.samples import NAN, day, make_df, session_settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def briefed(spark):
    def make_indicator_row(record_id, ticker, day_offset, **indicators):
        return {
            "record_id": record_id,
            "ticker": ticker,
            "bar_date": day(day_offset),
            **indicators,
        }

    def make_metric_row(
        ticker, day_offset, year, tier, win_rate, metric_type=PICK_METRICS
    ):
        columns = (
            "ticker",
            "run_date",
            "pick_year",
            "tier",
            "win_rate_pct",
            "metric_type",
        )
        return dict(
            zip(columns, (ticker, day(day_offset), year, tier, win_rate, metric_type))
        )

    latest_tiers = {
        "CLIMBER": SILVER,
        "PEAKED": DIAMOND,
        "UNKNOWN": DIAMOND,
        "WEAK": GOLDEN,
    }
    tier_rows = [
        (0, "CLIMBER", day(0), NO_TIER),
        *((1, ticker, day(1), tier) for ticker, tier in latest_tiers.items()),
    ]
    indicator_rows = [
        make_indicator_row(9, "CLIMBER", 0, rsi=50),
        make_indicator_row(1, "CLIMBER", 1, rsi=50),
        make_indicator_row(
            2, "CLIMBER", 1, close_price=2.675, sma200=2, williams_r=-20, macd=-0.001
        ),
        make_indicator_row(3, "PEAKED", 1, williams_r=-19.99),
        make_indicator_row(4, "WEAK", 1, williams_r=-50),
    ]
    metric_rows = [
        make_metric_row("CLIMBER", 0, 2025, DIAMOND, 1),
        make_metric_row("CLIMBER", 1, None, DIAMOND, 2),
        make_metric_row("CLIMBER", 1, 2024, SILVER, 3),
        make_metric_row("CLIMBER", 1, 2024, GOLDEN, 61),
        make_metric_row("CLIMBER", 2, None, None, 5, SIGNAL_METRICS),
        make_metric_row("WEAK", 0, 2024, GOLDEN, NAN),
    ]
    logs = zip(
        (TIER_LOG_SCHEMA, INDICATOR_LOG_SCHEMA, BACKTEST_LOG_SCHEMA),
        (tier_rows, indicator_rows, metric_rows),
    )
    return briefing.build_ticker_briefing(
        *(make_df(spark, schema, rows) for schema, rows in logs)
    )


def test_screen_rejects_only_overbought_diamond_picks(briefed):
    assert collect_sorted_tuples(
        briefing.screen_candidates(briefed),
        "ticker",
        "upgrades",
        "is_preferred",
        "above_sma200",
    ) == [
        ("CLIMBER", 1, True, True),
        ("UNKNOWN", 0, False, False),
        ("WEAK", 0, False, False),
    ]


def test_briefing_text_uses_latest_records_and_marks_missing_values(briefed):
    rows_by_ticker = {
        row.ticker: row for row in briefing.with_briefing_text(briefed).collect()
    }
    assert rows_by_ticker["CLIMBER"].indicators_text == (
        "Price: 2.68, RSI: N/A, MACD: -0.00, WM%R: -20.00, SMA20: N/A, SMA50: N/A, SMA200: 2.00, A/D Line: N/A"
    )
    assert (
        rows_by_ticker["CLIMBER"].backtest_text
        == "Win Rate: 61.00%, Avg Win Return: N/A%"
    )
    assert (
        rows_by_ticker["WEAK"].backtest_text == "Win Rate: N/A%, Avg Win Return: N/A%"
    )
    assert (
        rows_by_ticker["UNKNOWN"].indicators_text,
        rows_by_ticker["UNKNOWN"].backtest_text,
    ) == ("N/A", "N/A")


def test_failed_model_call_falls_back_to_briefing_text(briefed, tmp_path):
    def stub_model(prompt):
        ticker = prompt.split("Ticker: ")[1].split("\n")[0]
        (tmp_path / ticker).touch(exist_ok=False)
        return {
            "CLIMBER": "```text\nPICK: strong orders.\n```",
            "WEAK": "Skip - no news.",
        }[ticker]

    recommendations_df = commentary.recommend_picks(
        briefed, commentary.LanguageModel(stub_model, retries=0)
    )
    assert collect_sorted_tuples(
        recommendations_df, "ticker", "verdict", "failure"
    ) == [
        ("CLIMBER", "pick", None),
        ("PEAKED", "rejected", None),
        ("UNKNOWN", "unreviewed", "KeyError: 'UNKNOWN'"),
        ("WEAK", "skip", None),
    ]
    explanations = dict(
        collect_sorted_tuples(recommendations_df, "ticker", "explanation")
    )
    assert (explanations["CLIMBER"], explanations["UNKNOWN"]) == (
        "strong orders.",
        "Diamond Pick | N/A | N/A",
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "CLIMBER",
        "UNKNOWN",
        "WEAK",
    ]


def test_ranks_picks_by_conviction_and_preserves_minus_signs(briefed):
    responses = {
        "CLIMBER": "**PICK 70/100** - 5% cheaper",
        "UNKNOWN": "SKIP: -12% growth",
        "WEAK": "pick (95/100): -1% only",
    }
    model = commentary.LanguageModel(
        lambda prompt: responses[prompt.split("Ticker: ")[1].split("\n")[0]],
        concurrency=2,
    )
    assert collect_sorted_tuples(
        commentary.recommend_picks(briefed, model)
        .filter("ticker != 'PEAKED'")
        .drop("tier", "failure")
    ) == [
        ("CLIMBER", "pick", 70, 2, "5% cheaper"),
        ("UNKNOWN", "skip", None, None, "-12% growth"),
        ("WEAK", "pick", 95, 1, "-1% only"),
    ]


def test_model_retries_empty_responses_and_times_out_slow_calls():
    responses = iter([None, " ", "At last."])
    assert commentary.LanguageModel(
        lambda _: next(responses), retries=2, pause_seconds=0
    ).answer("?") == ("At last.", None)
    assert commentary.LanguageModel(
        lambda _: time.sleep(1), timeout_seconds=0.01, retries=0
    ).answer("?") == (None, "TimeoutError")


def test_news_commentary_deduplicates_symbols_and_separates_failed_calls(spark):
    report_df = make_df(spark, "symbol string", [("A.NS",), ("A.NS",), ("B.NS",)])
    model = commentary.LanguageModel(
        lambda prompt: "Calm." if "A.NS" in prompt else " ", pause_seconds=0
    )
    succeeded_df, failed_df = commentary.generate_news_commentary(
        report_df, model, day(0)
    )
    assert (collect_sorted_tuples(succeeded_df), collect_sorted_tuples(failed_df)) == (
        [("A.NS", 2, "Calm.")],
        [("B.NS", "the reply was empty")],
    )


def test_configured_model_generates_commentary_for_every_report_symbol(
    spark, small_data
):
    with session_settings(
        spark,
        {
            commentary.MODEL_CONFIG_KEY: "string:capwords",
            f"{commentary.MODEL_CONFIG_KEY}.retries": "0",
        },
    ):
        news_rows = holding_news_commentary(spark, small_data).collect()
    assert {(row.symbol,) for row in news_rows} == set(
        collect_sorted_tuples(portfolio_report(spark, small_data), "symbol")
    )
    assert news_rows and all(
        row.commentary.startswith("Today Is 2025-06-27") for row in news_rows
    )
