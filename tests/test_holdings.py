"""Tests for holdings valuation."""

import pytest

from barframe.operators import holdings
from barframe.schemas import BARS_SCHEMA, HOLDING_SNAPSHOTS_SCHEMA
from tests.samples import (
    NAN,
    make_bar_rows,
    make_bars_df,
    day,
    make_df,
    collect_sorted_tuples,
)


def make_holdings_df(spark, *positions, file_name="h.csv"):
    """Build one account's holdings snapshot from (instrument, quantity, amount invested) tuples."""
    rows = [
        (holding_id, 1, file_name, instrument, qty, None, invested)
        for holding_id, (instrument, qty, invested) in enumerate(positions)
    ]
    return make_df(spark, HOLDING_SNAPSHOTS_SCHEMA, rows)


def test_latest_holdings_use_last_file_name_in_code_point_order(spark):
    account_files = [
        (1, "x (1).csv"),
        (1, "x.csv"),
        (1, "Z.csv"),
        (1, "x.csv"),
        (2, "A.csv"),
    ]
    rows = [
        (holding_id, account_id, file_name, None, None, NAN, 1)
        for holding_id, (account_id, file_name) in enumerate(account_files)
    ]
    latest_df = holdings.get_latest_holdings(
        make_df(spark, HOLDING_SNAPSHOTS_SCHEMA, rows)
    )
    assert collect_sorted_tuples(latest_df, "holding_id", "avg_cost") == [
        (1, None),
        (3, None),
        (4, None),
    ]


def test_pnl_requires_price_and_invested_amount(spark):
    holdings_df = make_holdings_df(
        spark,
        ("AAA", 10, 1000),
        ("AAA", 10, 0),
        ("AAA", 10, None),
        ("AAA", None, 5),
        ("aaa", 1, 0),
        (None, 1, 1),
    )
    valued_df = holdings.value_holdings(
        holdings_df, make_bars_df(spark, [50, 110, None])
    )
    assert [
        pnl_pct
        for _, pnl_pct in collect_sorted_tuples(valued_df, "holding_id", "pnl_pct")
    ] == [10, 0, 0, None, None, None]


def test_trailing_changes_skip_nulls_and_require_365_closes(spark):
    rows = make_bar_rows([*range(1, 300), None, *range(300, 366)]) + make_bar_rows(
        [None, *range(364)], "SHORT"
    )
    (row,) = holdings.compute_trailing_changes(
        make_df(spark, BARS_SCHEMA, rows)
    ).collect()
    assert (row.today_close, row.yesterday_close, row.close_7, row.close_365) == (
        365,
        364,
        359,
        1,
    )
    assert row.change_365_pct == pytest.approx(36_400)


def test_report_formats_values_with_percent_changes(spark):
    holdings_df = make_holdings_df(
        spark, ("AAA", 1, 728), ("AAA", 1, -5), ("AAA", None, 1), ("OTHER", 1, 1)
    )
    report_df = holdings.build_holdings_report(
        holdings_df, make_bars_df(spark, range(365))
    )
    assert collect_sorted_tuples(
        report_df, "holding_id", "yesterday_text", "text_365", "invested_text"
    ) == [
        (0, "363.00(0.28%)", None, "728.00(-50.00%)"),
        (1, "363.00(0.28%)", None, "0.00(0.00%)"),
        (2, "363.00(0.28%)", None, None),
    ]


def test_exposure_marks_holdings_without_close_as_unpriced(spark):
    rows = [
        ("A.NS", day(0), 10, "None"),
        ("A.NS", day(1), None, "Silver Pick"),
        ("B.NS", day(0), None, "None"),
    ]
    tiered_df = make_df(
        spark, "ticker string, bar_date date, close_price double, tier string", rows
    )
    exposure_df = holdings.compute_exposure_by_tier(
        make_holdings_df(spark, ("A", 3, 1), ("A", None, 1), ("B", 1, 1), ("C", 1, 1)),
        tiered_df,
    )
    assert collect_sorted_tuples(exposure_df) == [
        (1, "Silver Pick", 2, 30, 100),
        (1, "Unpriced", 2, 0, 0),
    ]


@pytest.mark.parametrize(
    ("file_name", "expected"),
    [
        ("h-2023-12-31.csv", (3, 0, 0, 0, 0)),
        ("h-2024-01-02.csv", (3, 1, 10, 40, 300)),
        ("h-2024-01-03.csv", (3, 1, 10, 40, 300)),
        ("h-2030-01-01.csv", (3, 1, 10, 80, 700)),
        ("undated.csv", (3, 0, 0, 0, 0)),
    ],
)
def test_snapshot_is_valued_at_latest_close_as_of_file_date(spark, file_name, expected):
    holdings_df = make_holdings_df(
        spark, ("AAA", 2, 10), ("AAA", 2, NAN), ("AAA", None, 10), file_name=file_name
    )
    (valuation,) = collect_sorted_tuples(
        holdings.value_snapshots(holdings_df, make_bars_df(spark, [10, 20, None, 40]))
    )
    assert valuation[3:] == expected
