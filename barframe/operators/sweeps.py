"""Parameter sweeps that measure the backtest's sensitivity to its thresholds and holding period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions.numbers import above, at_least, holds, percent, percent_change
from barframe.functions.series import BY_TICKER
from barframe.operators.backtest import (
    is_after_warmup,
    get_historical_picks,
    pick_metrics,
    aggregate_outcomes,
)
from barframe.operators.screens import is_pick, compute_score, score_to_tier
from barframe.rules import DIAMOND, HOLDING_DAYS, ZONES


def sweep_thresholds(
    backtest_df: DataFrame,
    rsi_floors: Sequence[float] = (50, 55, 60, 65),
    williams_floors: Sequence[float] = (-30, -22, -15),
) -> DataFrame:
    """Compute pick metrics by tier for every combination of RSI floor and Williams %R floor.

    Bars are pre-aggregated once by the highest floors they meet. Only those few aggregate rows are
    exploded across the parameter grid, so a finer grid adds very little cost.
    """
    group_columns = [
        _highest_floor_cleared("rsi", rsi_floors).alias("rsi_level"),
        _highest_floor_cleared("williams_r", williams_floors).alias("williams_level"),
        "macd_flag",
    ]
    flags = [
        holds(F.col("rsi_level") >= F.col("rsi_min")),
        holds(F.col("williams_level") >= F.col("williams_min")),
        F.col("macd_flag"),
    ]
    return (
        aggregate_outcomes(backtest_df.filter(is_after_warmup()), group_columns)
        .withColumn("rsi_min", F.explode(F.lit(list(rsi_floors))))
        .withColumn("williams_min", F.explode(F.lit(list(williams_floors))))
        .withColumn("tier", score_to_tier(compute_score(flags)))
        .filter(is_pick())
        .groupBy("rsi_min", "williams_min", "tier")
        .agg(*pick_metrics())
    )


def sweep_holding_periods(
    backtest_df: DataFrame, periods: Sequence[int] = (1, 3, 5, 10, 20)
) -> DataFrame:
    """Compare the peak return (highest high) with the exit return (last close) for each tier and holding period."""
    close = F.col("close_price")
    return_columns = {}
    period_metrics = []
    for days in periods:
        peak_col = f"peak_{days}"
        exit_col = f"exit_{days}"
        return_columns[peak_col] = percent_change(
            BY_TICKER.over_next_days("max(high_price)", days), close
        )
        return_columns[exit_col] = percent_change(
            BY_TICKER.over_next_days("last(close_price) IGNORE NULLS", days), close
        )
        period_metrics.append(
            F.struct(
                F.lit(days).alias("holding_days"),
                F.count("*").alias("total_picks"),
                F.count_if(F.col(peak_col) > 0).alias("peak_wins"),
                F.count_if(F.col(exit_col) > 0).alias("exit_wins"),
                F.avg(peak_col).alias("avg_peak_pct"),
                F.avg(exit_col).alias("avg_exit_pct"),
            )
        )
    tier_metrics_df = (
        get_historical_picks(backtest_df.withColumns(return_columns))
        .groupBy("tier")
        .agg(F.array(*period_metrics).alias("periods"))
    )
    exploded_df = tier_metrics_df.select("tier", F.inline("periods"))
    return exploded_df.select(
        "holding_days",
        *(name for name in exploded_df.columns if name != "holding_days"),
    )


def compare_overbought_picks(
    backtest_df: DataFrame, horizons: Sequence[int] = (1, 2)
) -> DataFrame:
    """Compare the forward close-to-close returns of overbought and other picks, by tier.

    The briefing rejects Diamond picks that are overbought on Williams %R because they are expected
    to fall within a session or two. This tests that assumption. Horizons are measured in bars.
    """
    close = F.col("close_price")
    return_columns = {}
    agg_exprs = []
    for horizon in horizons:
        name = f"change_{horizon}_pct"
        return_columns[name] = percent_change(
            BY_TICKER.following(close, horizon), close
        )
        decline_rate = percent(F.count_if(F.col(name) < 0), F.count(name))
        agg_exprs += [
            decline_rate.alias(f"fell_{horizon}_pct"),
            F.avg(name).alias(f"avg_{name}"),
        ]
    is_overbought = holds(
        above(F.col("williams_r"), ZONES["williams_zone"].overbought)
    ).alias("is_overbought")
    picks = get_historical_picks(backtest_df.withColumns(return_columns))
    return picks.groupBy("tier", is_overbought).agg(
        F.count("*").alias("total_picks"), *agg_exprs
    )


def walk_forward_rsi_floor(
    picks: DataFrame,
    floors: Sequence[float] = (55, 60, 65, 70),
    min_training_picks: int = 10,
    holding_days: int = HOLDING_DAYS,
) -> DataFrame:
    """Select the RSI floor with the best training win rate per ticker and year, and report its out-of-sample results.

    Training uses only Diamond picks whose holding period ended before the year began. Ties, and tickers
    with too few training picks, get the lowest floor.
    """
    peak_return = F.col("peak_return_pct")
    meets_floor = at_least(F.col("rsi"), F.col("rsi_min"))
    exit_year = F.year(F.date_add("bar_date", holding_days))
    # A pick is in the test set for its own year and enters the training set the year after its holding period ends.
    splits = F.array(
        F.struct(F.col("pick_year").alias("year"), F.lit(True).alias("is_test")),
        F.struct((exit_year + 1).alias("year"), F.lit(False).alias("is_test")),
    )
    is_test = F.col("is_test")
    yearly_df = (
        picks.filter((F.col("tier") == DIAMOND) & peak_return.isNotNull())
        .select("ticker", "rsi", peak_return, F.inline(splits))
        .withColumn("rsi_min", F.explode(F.lit(list(floors))))
        .groupBy("ticker", "rsi_min", F.col("year").alias("pick_year"))
        .agg(
            F.bool_or(is_test).alias("has_picks"),
            F.count_if(~is_test & meets_floor).alias("train_picks"),
            F.count_if(~is_test & meets_floor & (peak_return > 0)).alias("train_wins"),
            F.count_if(is_test & meets_floor).alias("test_picks"),
            F.count_if(is_test & meets_floor & (peak_return > 0)).alias("test_wins"),
        )
    )
    expanding_window = Window.partitionBy("ticker", "rsi_min").orderBy("pick_year")
    cumulative_df = yearly_df.withColumns(
        {
            name: F.sum(name).over(expanding_window)
            for name in ("train_picks", "train_wins")
        }
    )
    train_win_rate = F.when(
        F.col("train_picks") >= min_training_picks,
        F.try_divide(F.col("train_wins"), F.col("train_picks")),
    )
    floor_metrics = F.struct(
        "rsi_min", "train_picks", "train_wins", "test_picks", "test_wins"
    )
    best_floor = F.max_by(
        floor_metrics, F.struct(train_win_rate, -F.col("rsi_min"))
    ).alias("best")
    best_floors_df = (
        cumulative_df.filter("has_picks").groupBy("ticker", "pick_year").agg(best_floor)
    )
    return best_floors_df.select("ticker", "pick_year", "best.*")


def _highest_floor_cleared(indicator: str, floors: Sequence[float]) -> Column:
    """Return the highest floor that the indicator meets, or null if it meets none or is not rising."""
    value = F.col(indicator)
    floor_matches = [
        F.when(at_least(value, floor), floor) for floor in sorted(floors, reverse=True)
    ]
    return F.when(above(value, F.col(f"{indicator}_prev")), F.coalesce(*floor_matches))
