"""Queries that measure the historical performance of picks and signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.layers import apply_layers
from barframe.operators import backtest, replay, sweeps
from barframe.operators.distributions import compute_return_quantiles
from barframe.plans.inputs import load_stored_bars
from barframe.schemas import BAR_KEY_COLUMNS
from barframe.scratch import materialize

_OUTCOME_COLUMNS = ("peak_high", "peak_date", "peak_return_pct")


def warmup_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date on which each ticker has all the indicators required for a backtest."""
    return backtest.get_backtest_start_dates(_load_backtested_bars(spark, data_dir))


def forward_peak_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's peak high and peak return over the next five calendar days."""
    return apply_layers(
        load_stored_bars(spark, data_dir), backtest.forward_peak()
    ).select(*BAR_KEY_COLUMNS, "close_price", *_OUTCOME_COLUMNS)


def historical_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pick after its ticker's warm-up period, with its selection reasons and outcome."""
    reason_columns = (
        "tier",
        "score",
        "conditions",
        "close_price",
        "rsi",
        "macd",
        "macd_signal",
        "williams_r",
        "cci",
    )
    return _load_picks(spark, data_dir).select(
        *BAR_KEY_COLUMNS, "pick_year", *reason_columns, *_OUTCOME_COLUMNS
    )


def pick_performance_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical pick counts, win and loss rates and mean returns by ticker, tier and year."""
    return backtest.compute_yearly_performance(_load_picks(spark, data_dir))


def tier_edge_over_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's yearly performance with the market baseline (random selection) on the same days."""
    return backtest.compute_edge_over_market(_load_backtested_bars(spark, data_dir))


def shortlist_pick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly pick metrics for the currently shortlisted tickers."""
    return backtest.compute_shortlist_performance(
        _load_backtested_bars(spark, data_dir)
    )


def pick_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of pick returns by tier and year."""
    return compute_return_quantiles(_load_picks(spark, data_dir))


def common_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading dates starting on the day the last ticker completes its warm-up period."""
    start_dates_df = materialize(
        _load_backtested_bars(spark, data_dir)
        .groupBy("bar_date")
        .agg(F.max("start_date").alias("start_date"))
    )
    return replay.get_calendar_dates(
        start_dates_df, replay.get_calendar_span(start_dates_df)
    )


def asof_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks for each common-calendar date, using the latest bars as of that date."""
    return replay.replay_screen(load_stored_bars(spark, data_dir))


def pick_performance_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate common-calendar pick metrics by tier, by ticker and by both."""
    return backtest.compute_performance_by_tier_and_ticker(asof_picks(spark, data_dir))


def daily_tier_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pick return per date, with one column per tier."""
    return replay.compute_daily_returns(asof_picks(spark, data_dir))


def cumulative_tier_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each tier's daily mean returns into a growth curve."""
    return replay.compound_returns(daily_tier_returns(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pick metrics by tier over a grid of RSI and Williams %R thresholds."""
    return sweeps.sweep_thresholds(_load_backtested_bars(spark, data_dir))


def holding_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the peak return with the return at the final close, by tier and holding period."""
    return sweeps.sweep_holding_periods(_load_backtested_bars(spark, data_dir))


def overbought_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the briefing's assumption that overbought picks fall within two sessions more often than other picks."""
    return sweeps.compare_overbought_picks(_load_backtested_bars(spark, data_dir))


def walk_forward_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker and year, fit a minimum RSI on earlier Diamond picks and evaluate it on that year."""
    return sweeps.walk_forward_rsi_floor(_load_picks(spark, data_dir))


def _load_backtested_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.backtest_bars(load_stored_bars(spark, data_dir))


def _load_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.get_historical_picks(_load_backtested_bars(spark, data_dir))
