"""Queries that value account holdings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs.reports import write_news_commentary, write_portfolio_report
from barframe.operators import holdings
from barframe.operators.commentary import load_configured_model
from barframe.operators.screens import compute_tiers
from barframe.plans.inputs import DEFAULT_RUN_DATE, load_stored_bars, table
from barframe.scratch import create_scratch_dir


def latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each account's latest holdings snapshot."""
    return holdings.get_latest_holdings(table(spark, data_dir, "holding_snapshots"))


def holdings_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current holding with its latest available close and percentage P&L."""
    return holdings.value_holdings(
        latest_holdings(spark, data_dir), load_stored_bars(spark, data_dir)
    ).select(
        "holding_id",
        "account_id",
        "symbol",
        "qty",
        "avg_cost",
        "invested",
        "close_date",
        "last_close",
        "pnl_pct",
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close and its change over six lookback periods, for tickers with enough history."""
    return holdings.compute_trailing_changes(load_stored_bars(spark, data_dir))


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each current holding's latest close, trailing returns and P&L, as numbers and formatted text."""
    snapshots_df = table(spark, data_dir, "holding_snapshots")
    return write_portfolio_report(
        snapshots_df, load_stored_bars(spark, data_dir), create_scratch_dir(spark)
    )


def holdings_momentum_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's market value by the momentum tier of its holdings."""
    return holdings.compute_exposure_by_tier(
        latest_holdings(spark, data_dir),
        compute_tiers(load_stored_bars(spark, data_dir)),
    )


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each holdings snapshot using prices as of the snapshot date."""
    return holdings.value_snapshots(
        table(spark, data_dir, "holding_snapshots"), load_stored_bars(spark, data_dir)
    )


def holding_news_commentary(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the configured language model's news analysis per portfolio symbol, omitting those with no response."""
    report_df = holdings.build_holdings_report(
        latest_holdings(spark, data_dir), load_stored_bars(spark, data_dir)
    )
    return write_news_commentary(
        report_df, load_configured_model(spark), run_date, create_scratch_dir(spark)
    )
