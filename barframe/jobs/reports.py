"""Jobs that publish the briefing and the holdings report as tables."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from barframe.jobs.logs import Logs
from barframe.jobs.rejects import quarantine_rejects
from barframe.operators.briefing import build_ticker_briefing
from barframe.operators.commentary import (
    LanguageModel,
    generate_news_commentary,
    recommend_picks,
)
from barframe.operators.holdings import (
    account_statement,
    build_holdings_report,
    get_latest_holdings,
)
from barframe.operators.tier_moves import get_picks_on_latest_date
from barframe.sources.holdings_csv import read_holdings
from barframe.sources.tables import create_empty_df, publish_table

logger = logging.getLogger(__name__)


def write_briefing(logs: Logs, output: str) -> DataFrame:
    """Write and return the briefing for the shortlisted tickers. Skips the write if there are none."""
    tier_log = logs.tiers.read()
    briefing = build_ticker_briefing(
        tier_log, logs.indicators.read(), logs.backtests.read()
    )
    if get_picks_on_latest_date(tier_log).isEmpty():
        logger.info("No ticker is shortlisted, so there is no briefing")
        return create_empty_df(briefing.sparkSession, briefing.schema)
    return publish_table(briefing, f"{output}/briefing")


def write_recommendations(
    briefing: DataFrame, model: LanguageModel | None, output: str
) -> DataFrame:
    """Write and return the model's recommendation for each ticker, falling back to the plain briefing."""
    return publish_table(recommend_picks(briefing, model), f"{output}/recommendations")


def write_portfolio_report(
    snapshots: DataFrame, bars: DataFrame, output: str
) -> DataFrame:
    """Write and return the holdings report based on each account's latest file."""
    return publish_table(
        build_holdings_report(get_latest_holdings(snapshots), bars),
        f"{output}/portfolio_report",
    )


def write_account_statement(
    holdings_root: str, bars: DataFrame, output: str
) -> DataFrame:
    """Write and return each account's value and profit, using the latest file in its ``holdings_root`` subfolder."""
    accounts, holdings, malformed = read_holdings(bars.sparkSession, holdings_root)
    quarantine_rejects(malformed, f"{output}/rejected_holdings")
    return publish_table(
        account_statement(accounts, holdings, bars), f"{output}/account_statement"
    )


def write_news_commentary(
    report: DataFrame, model: LanguageModel | None, today: dt.date, output: str
) -> DataFrame:
    """Write and return the model's news commentary on a report's symbols, quarantining failed calls."""
    commentary, failed_calls = generate_news_commentary(report, model, today)
    quarantine_rejects(failed_calls, f"{output}/failed_news_calls")
    return publish_table(commentary, f"{output}/news_commentary")
