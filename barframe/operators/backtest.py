"""Backtest the performance of historical picks.

A "return" here compares the highest high within the holding period with the pick's close. It measures
opportunity, and overstates what a trade would have earned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions import indicators
from barframe.functions.layers import Layers, apply_layers
from barframe.functions.numbers import above, all_not_null, percent, percent_change
from barframe.functions.series import BY_TICKER, SeriesSpec
from barframe.operators.screens import (
    is_pick,
    latest_flag,
    with_latest_tier,
    with_tiers,
)
from barframe.partitions import repartition_by_keys
from barframe.rules import HOLDING_DAYS, STANDARD_RULES, MomentumRules

OUTCOME_TOTAL_COLUMNS = ("picks", "wins", "losses", "won_pct", "lost_pct")
PICK_METRIC_COLUMNS = (
    "total_picks",
    "winning_picks",
    "losing_picks",
    "win_rate_pct",
    "loss_rate_pct",
    "avg_win_pct",
    "avg_loss_pct",
    "avg_return_pct",
)


def backtest_bars(
    bars: DataFrame,
    *extra_layers: Layers,
    rules: MomentumRules = STANDARD_RULES,
    holding_days: int = HOLDING_DAYS,
    series: SeriesSpec = BY_TICKER,
    resume_on: str | None = None,
) -> DataFrame:
    """Add the tier, outcome, ``is_latest``, ``start_date`` and any ``extra_layers`` to price bars.

    ``start_date`` ends the ticker's warm-up: it is the first date with every indicator present, and is
    null on earlier bars. ``resume_on`` works as in ``momentum``; the bar to resume from must also have
    ``start_date``, and all bars must already have the ``long_average_flag`` column.
    """
    bars = bars if resume_on else repartition_by_keys(bars, series.keys)
    oscillators = (
        indicators.momentum(series, resume_on),
        indicators.mfi(series=series),
    )
    warmup_layers = [] if resume_on else long_average_flag(series)
    layers = (
        *oscillators,
        warmup_layers,
        latest_flag(series),
        forward_peak(holding_days, series),
    )
    has_all_indicators = F.col("has_long_average") & all_not_null(
        "rsi", "mfi", "macd", "williams_r", "cci"
    )
    ready_date = indicators.resume_from_state(
        "start_date", F.when(has_all_indicators, F.col("bar_date")), series, resume_on
    )
    start_date = F.min(ready_date).over(series.so_far)
    return with_tiers(
        apply_layers(bars, *layers, *extra_layers).withColumn("start_date", start_date),
        rules,
        series,
    )


def long_average_flag(series: SeriesSpec = BY_TICKER) -> Layers:
    """Define ``has_long_average``: whether the longest moving average exists. Far cheaper than computing it."""
    return [
        {
            "has_long_average": series.has_last(
                max(indicators.SMA_PERIODS), F.col("close_price")
            )
        }
    ]


def is_after_warmup() -> Column:
    """Return whether a bar is strictly after its ticker's ``start_date``."""
    return F.col("bar_date") > F.col("start_date")


def get_backtest_start_dates(backtested: DataFrame) -> DataFrame:
    """Return the ``start_date`` and the number of bars after it for each ticker that completes its warm-up."""
    started_bars = backtested.filter(F.col("start_date").isNotNull())
    return started_bars.groupBy("ticker", "start_date").agg(
        F.count_if(is_after_warmup()).alias("bars_after")
    )


def forward_peak(days: int = HOLDING_DAYS, series: SeriesSpec = BY_TICKER) -> Layers:
    """Define ``peak_high`` over the next ``days`` calendar days, its earliest ``peak_date`` and ``peak_return_pct``.

    The window needs every bar, so filter afterwards.
    """
    peak_sort_key = (
        "if(high_price IS NULL, NULL, struct(high_price, -unix_date(bar_date)))"
    )
    peak_columns = {
        "peak_high": series.over_next_days("max(high_price)", days),
        "peak_date": series.over_next_days(f"max_by(bar_date, {peak_sort_key})", days),
    }
    return [
        peak_columns,
        {"peak_return_pct": percent_change(F.col("peak_high"), F.col("close_price"))},
    ]


def get_historical_picks(backtested: DataFrame) -> DataFrame:
    """Return the picks after each ticker's warm-up period, with their ``pick_year``."""
    return backtested.filter(is_pick() & is_after_warmup()).withColumn(
        "pick_year", F.year("bar_date")
    )


def aggregate_outcomes(
    picks: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``OUTCOME_TOTAL_COLUMNS`` and any ``extra_aggs`` per key. Unlike means, totals can be re-aggregated."""
    peak_return = F.col("peak_return_pct")
    return picks.groupBy(*keys).agg(
        F.count("*").alias("picks"),
        F.count_if(peak_return > 0).alias("wins"),
        F.count_if(peak_return <= 0).alias("losses"),
        F.sum(F.when(peak_return > 0, peak_return).otherwise(0.0)).alias("won_pct"),
        F.sum(F.when(peak_return <= 0, peak_return).otherwise(0.0)).alias("lost_pct"),
        *extra_aggs,
    )


def pick_metrics() -> list[Column]:
    """Return aggregate expressions that derive the ``PICK_METRIC_COLUMNS`` from outcome totals.

    A pick without an outcome counts in the total only, so the win and loss rates may sum to less than 100.
    """
    picks, wins, losses, won_pct, lost_pct = map(F.sum, OUTCOME_TOTAL_COLUMNS)
    metrics = (
        picks,
        wins,
        losses,
        percent(wins, picks),
        percent(losses, picks),
        F.coalesce(F.try_divide(won_pct, wins), F.lit(0.0)),
        F.coalesce(F.try_divide(lost_pct, losses), F.lit(0.0)),
        F.try_divide(won_pct + lost_pct, wins + losses),
    )
    return [metric.alias(name) for name, metric in zip(PICK_METRIC_COLUMNS, metrics)]


def compute_performance(picks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute pick metrics per key."""
    return aggregate_outcomes(picks, keys).groupBy(*keys).agg(*pick_metrics())


def compute_yearly_performance(picks: DataFrame) -> DataFrame:
    """Compute pick metrics by ticker, tier and year."""
    return compute_performance(picks, ("ticker", "tier", "pick_year"))


def compute_shortlist_performance(backtested: DataFrame) -> DataFrame:
    """Compute yearly pick metrics for every tier of the currently shortlisted tickers, with ``latest_tier``."""
    shortlisted = with_latest_tier(backtested).filter(is_pick("latest_tier"))
    return compute_performance(
        get_historical_picks(shortlisted),
        ("ticker", "tier", "pick_year", "latest_tier"),
    )


def compute_performance_by_tier_and_ticker(picks: DataFrame) -> DataFrame:
    """Compute pick metrics by tier, by ticker and by both; ``grouped_by`` identifies the grouping set."""
    grouped_by = F.concat_ws(
        "_", *(F.when(F.grouping(key) == 0, key) for key in ("ticker", "tier"))
    )
    return (
        aggregate_outcomes(picks, ("ticker", "tier"))
        .groupingSets([["tier"], ["ticker"], ["ticker", "tier"]], "ticker", "tier")
        .agg(grouped_by.alias("grouped_by"), *pick_metrics())
        .select("grouped_by", "ticker", "tier", *PICK_METRIC_COLUMNS)
    )


def compute_edge_over_market(backtested: DataFrame) -> DataFrame:
    """Compare each tier's yearly win rate and mean return with those of all tickers past warm-up on the same days.

    Daily market metrics are weighted by the tier's bar count, so any difference comes only from the tier's selection.
    Bars without an outcome are excluded. Bars are pre-aggregated, so each window partition has one row per tier.
    """
    scored = backtested.filter(is_after_warmup() & F.col("peak_return_pct").isNotNull())
    bar_count = F.col("picks")
    wins = F.col("wins")
    return_sum = F.col("won_pct") + F.col("lost_pct")
    date_window = Window.partitionBy("bar_date")
    market_metrics = {
        "market_wins": percent(
            F.sum(wins).over(date_window), F.sum(bar_count).over(date_window)
        ),
        "market_return": F.sum(return_sum).over(date_window)
        / F.sum(bar_count).over(date_window),
    }
    daily_totals = aggregate_outcomes(scored, ("bar_date", "tier")).withColumns(
        market_metrics
    )
    return daily_totals.groupBy("tier", F.year("bar_date").alias("pick_year")).agg(
        F.sum(bar_count).alias("scored_bars"),
        F.count("*").alias("sessions"),
        percent(F.sum(wins), F.sum(bar_count)).alias("win_rate_pct"),
        (F.sum(bar_count * F.col("market_wins")) / F.sum(bar_count)).alias(
            "market_win_rate_pct"
        ),
        (F.sum(return_sum) / F.sum(bar_count)).alias("avg_return_pct"),
        (F.sum(bar_count * F.col("market_return")) / F.sum(bar_count)).alias(
            "market_return_pct"
        ),
        F.count_if(above(return_sum / bar_count, F.col("market_return"))).alias(
            "sessions_ahead"
        ),
    )
