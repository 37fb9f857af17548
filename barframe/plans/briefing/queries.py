"""Queries that build the briefing on shortlisted tickers from the stored logs."""

from pyspark.sql import DataFrame, SparkSession
from barframe.jobs.reports import write_briefing
from barframe.operators import briefing
from barframe.operators.commentary import load_configured_model, recommend_picks
from barframe.plans.inputs import table
from barframe.schemas import BAR_KEY_COLUMNS
from barframe.scratch import create_scratch_dir


def latest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pick metrics for each ticker."""
    return briefing.get_latest_pick_metrics(table(spark, data_dir, "backtest_log"))
