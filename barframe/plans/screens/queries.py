"""Screening queries that classify bars by tier, signal and zone."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.indicators import (
    MOMENTUM_INDICATORS,
    all_indicators,
    mfi,
    momentum,
)
from barframe.functions.layers import apply_layers
from barframe.jobs.series import write_shortlist_series
from barframe.operators import screens
from barframe.operators.keyed import top_n_per_key
from barframe.plans.inputs import DEFAULT_RUN_DATE, load_stored_bars, table
from barframe.rules import RULES_WITH_CCI, ZONES
from barframe.schemas import BAR_KEY_COLUMNS
from barframe.scratch import create_scratch_dir

_TIER_COLUMNS = ("score", "tier", "conditions")


def momentum_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's four momentum flags, score, tier and conditions met."""
    return _load_tiered_bars(spark, data_dir).select(
        *BAR_KEY_COLUMNS, *screens.FLAG_COLUMNS, *_TIER_COLUMNS
    )


def momentum_tiers_with_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's tier with the CCI condition included in the score, alongside its standard tier."""
    standard_tiers_df = _load_tiered_bars(spark, data_dir).withColumnRenamed(
        "tier", "standard_tier"
    )
    return screens.with_score(standard_tiers_df, RULES_WITH_CCI).select(
        *BAR_KEY_COLUMNS, "score", "tier", "standard_tier"
    )


def strict_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that meet all four momentum conditions."""
    return screens.filter_all_conditions_met(_load_tiered_bars(spark, data_dir)).select(
        *BAR_KEY_COLUMNS, *MOMENTUM_INDICATORS
    )


def compound_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that trigger a compound signal, with their confirmation columns."""
    triggered_df = screens.compute_signals(load_stored_bars(spark, data_dir)).filter(
        F.col("signal_name").isNotNull()
    )
    return triggered_df.select(
        *BAR_KEY_COLUMNS, "signal_name", *screens.CONFIRMATION_COLUMNS
    )


def indicator_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar as overbought, oversold or neutral on four oscillators, and add the MACD sign and spread."""
    oscillators_df = apply_layers(load_stored_bars(spark, data_dir), momentum(), mfi())
    return screens.with_zones(oscillators_df).select(
        *BAR_KEY_COLUMNS, *ZONES, "macd_sign", "macd_diff"
    )


def latest_two_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest two bars, which the daily screen compares."""
    return top_n_per_key(
        load_stored_bars(spark, data_dir), ["ticker"], [F.desc("bar_date")], 2
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar with its current and previous indicator values, tier and conditions met."""
    prev_columns = ("rsi_prev", "macd_prev", "williams_r_prev", "cci_prev")
    latest_df = screens.latest_bars(
        screens.compute_tiers(load_stored_bars(spark, data_dir), screens.latest_flag())
    )
    return latest_df.select(
        *BAR_KEY_COLUMNS,
        "close_price",
        *MOMENTUM_INDICATORS,
        *prev_columns,
        *_TIER_COLUMNS
    )


def latest_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers whose latest bar is a pick, with the conditions met and any signal triggered on that bar."""
    return screens.build_shortlist_report(
        screens.compute_signals(load_stored_bars(spark, data_dir))
    )


def basket_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers in each tier by basket and date."""
    return screens.compute_breadth_by_basket(
        _load_tiered_bars(spark, data_dir), table(spark, data_dir, "basket_members")
    )


def shortlist_series_by_tier(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the shortlisted tickers' indicator series partitioned by run date and tier, and return the stored rows."""
    tiered_df = screens.with_tiers(
        apply_layers(load_stored_bars(spark, data_dir), all_indicators())
    )
    return write_shortlist_series(tiered_df, run_date, create_scratch_dir(spark))


def _load_tiered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.compute_tiers(load_stored_bars(spark, data_dir))
