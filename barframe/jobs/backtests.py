"""Self-contained backtests that each load their own history first."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.jobs.history import reload_history, write_history
from barframe.jobs.staging import DEFAULT_PREFIX, stage_tables
from barframe.operators import backtest, screens
from barframe.operators.history import restrict_to_universe
from barframe.operators.replay import replay_screen
from barframe.sources.tables import publish_table

logger = logging.getLogger(__name__)


def run_staged_refresh(
    stored_bars: DataFrame,
    delta: DataFrame,
    universe: DataFrame,
    output: str,
    table_prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Upsert the delta via staging tables and publish the yearly backtest for the currently shortlisted tickers.

    The inputs remain queryable in the catalog as ``<table_prefix>_history`` and ``<table_prefix>_delta``.
    """
    staged = stage_tables(stored_bars, delta, output, table_prefix)
    history = write_history(staged.merged(), output)
    tickers = (
        staged.history.select("ticker").union(staged.delta.select("ticker")).distinct()
    )
    logger.info("The history holds %d tickers", tickers.count())

    backtest_results = backtest.backtest_bars(restrict_to_universe(history, universe))
    return publish_table(
        backtest.compute_shortlist_performance(backtest_results),
        f"{output}/shortlist_pick_metrics",
    )


def run_calendar_backtest(
    exports: DataFrame, universe: DataFrame, output: str
) -> DataFrame:
    """Reload the history, replay the screen on the common calendar and publish pick metrics for three groupings."""
    return _publish_calendar_metrics(reload_history(exports, universe, output), output)


def run_calendar_report(
    exports: DataFrame, universe: DataFrame, output: str
) -> DataFrame:
    """Run the calendar backtest and report per-tier performance for the currently shortlisted tickers.

    The shortlist uses the standard rules, while the backtest also includes the CCI condition. Writes
    ``shortlist`` and ``shortlist_calendar_metrics`` under ``output``, alongside the backtest's own tables.
    """
    history = reload_history(exports, universe, output)
    tier_metrics = _publish_calendar_metrics(history, output).filter(
        F.col("grouped_by") == "ticker_tier"
    )
    shortlist = publish_table(
        screens.build_shortlist_report(screens.compute_signals(history)),
        f"{output}/shortlist",
    )
    latest_tiers = shortlist.select(
        "ticker",
        F.col("bar_date").alias("latest_date"),
        F.col("tier").alias("latest_tier"),
    )
    columns = (
        "ticker",
        "tier",
        "latest_date",
        "latest_tier",
        *backtest.PICK_METRIC_COLUMNS,
    )
    return publish_table(
        tier_metrics.join(latest_tiers, "ticker").select(*columns),
        f"{output}/shortlist_calendar_metrics",
    )


def _publish_calendar_metrics(history: DataFrame, output: str) -> DataFrame:
    return publish_table(
        backtest.compute_performance_by_tier_and_ticker(replay_screen(history)),
        f"{output}/calendar_metrics",
    )
