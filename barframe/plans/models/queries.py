"""Queries that fit models on historical picks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import models
from barframe.operators.backtest import backtest_bars, get_historical_picks
from barframe.plans.inputs import load_stored_bars

_TEST_START_DATE = dt.date(2025, 1, 1)


def tier_upgrade_model(
    spark: SparkSession, data_dir: str, test_start_date: dt.date = _TEST_START_DATE
) -> DataFrame:
    """Predict the probability of a tier upgrade on the next bar for held-out Silver and Golden picks."""
    return models.predict_upgrades(
        backtest_bars(load_stored_bars(spark, data_dir)), test_start_date
    )


def pick_win_model(
    spark: SparkSession, data_dir: str, test_start_date: dt.date = _TEST_START_DATE
) -> DataFrame:
    """Predict the probability that each held-out pick trades above its close within five days."""
    return models.predict_wins(
        backtest_bars(load_stored_bars(spark, data_dir)), test_start_date
    )


def peak_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of pick returns on RSI, Williams %R and CCI for each tier."""
    return models.regress_returns(
        get_historical_picks(backtest_bars(load_stored_bars(spark, data_dir)))
    )


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters based on their pick behaviour features."""
    return models.cluster_tickers(
        models.compute_behaviour_features(
            get_historical_picks(backtest_bars(load_stored_bars(spark, data_dir)))
        )
    )
