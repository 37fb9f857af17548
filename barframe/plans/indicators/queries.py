"""Queries that compute technical indicators over each ticker's full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions import indicators
from barframe.functions.layers import apply_layers
from barframe.functions.series import BY_TICKER
from barframe.functions.smoothing import exponential_average, weight_of_span
from barframe.operators.distributions import compute_monthly_oscillator_quantiles
from barframe.partitions import repartition_by_keys
from barframe.plans.inputs import load_stored_bars
from barframe.schemas import BAR_KEY_COLUMNS, BARS_SCHEMA


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-bar simple moving averages of the close."""
    return apply_layers(_series(spark, data_dir), indicators.sma()).select(
        *BAR_KEY_COLUMNS, "sma20", "sma50", "sma200"
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-bar exponential moving averages of the close."""
    smoothing_factors = {
        f"ema{span}": weight_of_span(span) for span in indicators.SMA_PERIODS
    }
    ema_layers = [
        exponential_average(name, F.col("close_price"), alpha)
        for name, alpha in smoothing_factors.items()
    ]
    return apply_layers(_series(spark, data_dir), *ema_layers).select(
        *BAR_KEY_COLUMNS, *smoothing_factors
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, MACD and its signal line."""
    macd_df = apply_layers(_series(spark, data_dir), indicators.macd())
    return macd_df.select(*BAR_KEY_COLUMNS, "ema12", "ema26", "macd", "macd_signal")


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return apply_layers(_series(spark, data_dir), indicators.rsi()).select(
        *BAR_KEY_COLUMNS, "rsi"
    )


def williams_percent_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Williams %R, the position of each close within the 14-bar high-low range."""
    return apply_layers(_series(spark, data_dir), indicators.williams_r()).select(
        *BAR_KEY_COLUMNS, "williams_r"
    )


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MFI, positive money flow as a share of total money flow over 14 bars."""
    return apply_layers(_series(spark, data_dir), indicators.mfi()).select(
        *BAR_KEY_COLUMNS, "mfi"
    )


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CCI, which measures the typical price's deviation from its 20-bar mean."""
    return apply_layers(_series(spark, data_dir), indicators.cci()).select(
        *BAR_KEY_COLUMNS, "cci"
    )


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two variants of on-balance volume, one seeded with the first bar's volume and one with zero."""
    obv_df = apply_layers(
        _series(spark, data_dir),
        indicators.obv(),
        indicators.obv("zero", "obv_from_zero"),
    )
    return obv_df.select(*BAR_KEY_COLUMNS, "obv", "obv_from_zero")


def accumulation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulation/distribution line."""
    return apply_layers(_series(spark, data_dir), indicators.ad_line()).select(
        *BAR_KEY_COLUMNS, "ad_line"
    )


def volume_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar mean volume and flag bars whose volume exceeds 1.5 times that mean."""
    surge_df = apply_layers(_series(spark, data_dir), indicators.volume_surge())
    return surge_df.select(*BAR_KEY_COLUMNS, "volume", "volume_mean20", "is_surge")


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with all eleven indicators."""
    indicators_df = apply_layers(_series(spark, data_dir), indicators.all_indicators())
    return indicators_df.select(*BARS_SCHEMA.names, *indicators.INDICATORS)


def indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each oscillator's approximate 10th, 50th and 90th percentiles per month across all tickers."""
    oscillators = (
        indicators.rsi(),
        indicators.mfi(),
        indicators.williams_r(),
        indicators.cci(),
    )
    return compute_monthly_oscillator_quantiles(
        apply_layers(_series(spark, data_dir), *oscillators)
    )


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_by_keys(load_stored_bars(spark, data_dir), BY_TICKER.keys)
