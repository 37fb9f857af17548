"""Queries that run an end-to-end job or one of its log updates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe.functions.indicators import INDICATORS, all_indicators
from barframe.functions.layers import apply_layers
from barframe.jobs.backtests import (
    run_calendar_backtest,
    run_calendar_report,
    run_staged_refresh,
)
from barframe.jobs.staging import stage_tables
from barframe.operators import screens
from barframe.operators.history import restrict_to_universe, upsert_bars
from barframe.plans.inputs import DEFAULT_RUN_DATE, load_stored_bars, table
from barframe.schemas import BARS_SCHEMA
from barframe.scratch import create_scratch_dir
from barframe.sources import vendor


def staged_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delta through catalog tables and return the yearly backtest of the shortlisted tickers."""
    delta_df = table(spark, data_dir, "price_delta")
    members_df = table(spark, data_dir, "basket_members")
    return run_staged_refresh(
        load_stored_bars(spark, data_dir),
        delta_df,
        members_df,
        create_scratch_dir(spark),
    )


def staged_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all indicators on the upserted bars, reading directly from the bucketed history staging table."""
    delta_df = table(spark, data_dir, "price_delta")
    staged_tables = stage_tables(
        load_stored_bars(spark, data_dir),
        delta_df,
        create_scratch_dir(spark),
        "barframe_indicator_input",
    )
    return apply_layers(staged_tables.merged(), all_indicators()).select(
        *BARS_SCHEMA.names, *INDICATORS
    )


def calendar_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the price history from vendor files and run the common-calendar backtest."""
    exports_df = table(spark, data_dir, "vendor_exports")
    members_df = table(spark, data_dir, "basket_members")
    return run_calendar_backtest(exports_df, members_df, create_scratch_dir(spark))


def calendar_shortlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report common-calendar backtest performance by tier for the currently shortlisted tickers."""
    exports_df = table(spark, data_dir, "vendor_exports")
    members_df = table(spark, data_dir, "basket_members")
    return run_calendar_report(exports_df, members_df, create_scratch_dir(spark))


def _load_universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = vendor.validate_lines(
        vendor.parse_daily_lines(table(spark, data_dir, "vendor_exports"))
    ).accepted
    merged_df = upsert_bars(
        load_stored_bars(spark, data_dir), valid_df, vendor.LINE_ORDER_COLUMNS
    )
    return restrict_to_universe(merged_df, table(spark, data_dir, "basket_members"))
