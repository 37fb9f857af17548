"""Market-wide distributions, computed with mergeable sketches in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions.series import SeriesSpec
from barframe.operators.screens import is_pick

OSCILLATORS = ("rsi", "mfi", "williams_r", "cci")

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
_REGISTER_BITS = 14


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    count_column: str,
) -> DataFrame:
    """Compute the exact non-null count and approximate percentiles (``p05`` etc.) for each key."""
    estimates = F.percentile_approx(
        value_column,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    non_null = df.filter(F.col(value_column).isNotNull())
    summary = non_null.groupBy(*keys).agg(
        F.count("*").alias(count_column), estimates.alias("estimates")
    )
    columns = [
        F.col("estimates")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
    return summary.select(*keys, count_column, *columns)


def compute_return_quantiles(picks: DataFrame) -> DataFrame:
    """Compute pick return quantiles by tier and year, to show the dispersion that means do not capture."""
    return compute_quantiles(
        picks,
        ("tier", "pick_year"),
        "peak_return_pct",
        (5, 25, 50, 75, 95),
        "pick_count",
    )


def compute_monthly_oscillator_quantiles(indicators: DataFrame) -> DataFrame:
    """Compute each oscillator's monthly quantiles across all tickers, for validating the fixed zone thresholds."""
    monthly = indicators.select(
        F.trunc("bar_date", "month").alias("month_start"), *OSCILLATORS
    )
    unpivoted = monthly.unpivot("month_start", OSCILLATORS, "indicator_name", "value")
    return compute_quantiles(
        unpivoted,
        ("indicator_name", "month_start"),
        "value",
        (10, 50, 90),
        "value_count",
    )


def estimate_weekly_distinct_tickers(records: DataFrame) -> DataFrame:
    """Estimate the weekly and cumulative distinct ticker counts for each tier."""
    weekly = (
        records.filter(is_pick())
        .groupBy("tier", F.trunc("bar_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _REGISTER_BITS).alias("tickers"),
        )
    )
    series_spec = SeriesSpec(keys=("tier",), date="week_start")
    return weekly.select(
        "tier",
        "week_start",
        "record_count",
        F.hll_sketch_estimate("tickers").alias("week_tickers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("tickers").over(series_spec.so_far)
        ).alias("tickers_so_far"),
    )
