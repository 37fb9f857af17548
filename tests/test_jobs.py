"""Tests for batch job outputs and idempotency across reruns and restarts."""

import json
import logging
from pathlib import Path

import pytest

from barframe.functions.indicators import all_indicators
from barframe.functions.layers import apply_layers
from barframe.jobs.series import write_shortlist_series
from barframe.operators.screens import with_tiers
from barframe.schemas import (
    BACKTEST_LOG_SCHEMA,
    BARS_SCHEMA,
    BASKET_MEMBERS_SCHEMA,
    PRICE_DELTA_SCHEMA,
    PRICE_HISTORY_SCHEMA,
    TIER_LOG_SCHEMA,
)
from barframe.sources.bars_csv import BarsCsvTable
from tests.samples import make_bar_rows, day, make_df, collect_sorted_tuples

RUN_DATE = day(300)


def make_universe_df(spark, *tickers):
    return make_df(spark, "ticker string", [(ticker,) for ticker in tickers])


def read_stored_lines(table):
    part_files = Path(table.versions()[-1]).rglob("part-*")
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_series_rerun_overwrites_only_input_tickers_for_run_date(spark, tmp_path):
    def run_job(run_date, **closes_by_ticker):
        bars_df = make_df(
            spark,
            BARS_SCHEMA,
            [
                row
                for ticker, closes in closes_by_ticker.items()
                for row in make_bar_rows(closes, ticker)
            ],
        )
        stored_df = write_shortlist_series(
            with_tiers(apply_layers(bars_df, all_indicators())), run_date, str(tmp_path)
        )
        return collect_sorted_tuples(stored_df.groupBy("ticker", "tier_folder").count())

    run_job(day(0), A=[1, 2], B=[1, 2], C=[1, 2])
    assert run_job(day(1), A=[1, 2]) == [("A", "Silver_Pick", 2)]
    assert run_job(day(0), A=[2, 1], B=[1, 2, 3]) == [
        ("B", "Silver_Pick", 3),
        ("C", "Silver_Pick", 2),
    ]
    assert len(list(tmp_path.glob("2024-01-02/*/tier_folder=Silver_Pick"))) == 1
