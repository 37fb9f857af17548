"""Replay the screen on a trading calendar shared by all tickers."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions.numbers import percent_change
from barframe.functions.series import BY_TICKER, SeriesSpec
from barframe.functions.sessions import Sessions
from barframe.operators.backtest import backtest_bars
from barframe.operators.screens import is_pick
from barframe.rules import (
    DIAMOND,
    GOLDEN,
    HOLDING_DAYS,
    RULES_WITH_CCI,
    SILVER,
    MomentumRules,
)
from barframe.scratch import materialize

logger = logging.getLogger(__name__)

RETURN_COLUMNS = {
    DIAMOND: "diamond_return_pct",
    GOLDEN: "golden_return_pct",
    SILVER: "silver_return_pct",
}


class CalendarSpan(NamedTuple):
    """The first and last date of the common calendar; both are None if no ticker completes its warm-up period."""

    first_date: dt.date | None
    last_date: dt.date | None


def replay_screen(
    bars: DataFrame,
    rules: MomentumRules = RULES_WITH_CCI,
    holding_days: int = HOLDING_DAYS,
) -> DataFrame:
    """Return the picks and their outcomes for every date in the common calendar, and log its date range.

    The range depends on every ticker's indicators, so they are computed once and materialized.
    """
    dated_high = F.when(
        F.col("high_price").isNotNull(), F.struct("high_price", "bar_date")
    )
    window_columns = {
        "previous_date": BY_TICKER.previous("bar_date"),
        "next_date": BY_TICKER.following("bar_date"),
        "next_highs": F.collect_list(dated_high).over(
            BY_TICKER.in_order.rowsBetween(1, holding_days)
        ),
    }
    pick_details = F.struct(
        "ticker", "tier", "score", "close_price", "next_date", "next_highs"
    )
    pick = F.when(is_pick() & F.col("previous_date").isNotNull(), pick_details).alias(
        "pick"
    )
    backtest_df = materialize(
        backtest_bars(bars, [window_columns], rules=rules).select(
            "bar_date", "start_date", pick
        )
    )
    span = get_calendar_span(backtest_df)
    logger.info("The common calendar runs from %s to %s", *span)
    return _get_picks_as_of(backtest_df, span, holding_days)


def get_calendar_span(backtest_df: DataFrame) -> CalendarSpan:
    """Return the range from the date the last ticker completes its warm-up to the latest bar date."""
    first_date, last_date = backtest_df.agg(
        F.max("start_date"), F.max("bar_date")
    ).first()
    return CalendarSpan(first_date, last_date if first_date else None)


def get_calendar_dates(bars: DataFrame, span: CalendarSpan) -> DataFrame:
    """Return the distinct bar dates within the span as ``pick_date``."""
    bars_in_span = bars.filter(F.col("bar_date") >= F.lit(span.first_date))
    return bars_in_span.select(F.col("bar_date").alias("pick_date")).distinct()


def compute_daily_returns(picks: DataFrame) -> DataFrame:
    """Compute the mean peak return per pick date, with one column per tier. Tiers with no outcome get 0."""
    avg_returns = [
        F.coalesce(
            F.avg(F.when(F.col("tier") == tier, F.col("peak_return_pct"))), F.lit(0.0)
        ).alias(name)
        for tier, name in RETURN_COLUMNS.items()
    ]
    return picks.groupBy("pick_date").agg(*avg_returns)


def compound_returns(daily_returns: DataFrame) -> DataFrame:
    """Compound each tier's daily returns into ``growth``, a cumulative index with a base of 1."""
    wide_df = daily_returns.withColumnsRenamed(
        {name: tier for tier, name in RETURN_COLUMNS.items()}
    )
    long_df = wide_df.unpivot("pick_date", list(RETURN_COLUMNS), "tier", "return_pct")
    tier_series = SeriesSpec(keys=("tier",), date="pick_date")
    return long_df.withColumn(
        "growth", F.product(1 + F.col("return_pct") / 100).over(tier_series.so_far)
    )


def _get_picks_as_of(
    backtest_df: DataFrame, span: CalendarSpan, holding_days: int
) -> DataFrame:
    """Forward-fill each pick across the calendar dates before its ticker's next bar.

    Those dates form a range of session numbers. A holding period that starts before the next bar covers at most
    the next ``holding_days`` bars, whose highs are already stored on the pick, so no shuffle is needed.
    """
    sessions = Sessions.of(get_calendar_dates(backtest_df, span), "pick_date")
    start_session = sessions.number(F.col("bar_date"))
    next_bar_session = sessions.number(F.col("next_date"))
    filled_df = (
        backtest_df.filter(F.col("pick").isNotNull())
        .select("bar_date", "pick.*")
        .withColumn(
            "session",
            F.explode(
                F.when(
                    start_session < next_bar_session,
                    F.sequence(start_session, next_bar_session - 1),
                )
            ),
        )
        .withColumn("pick_date", sessions.date(F.col("session")))
    )

    holding_period_highs = F.filter(
        "next_highs", lambda bar: bar.bar_date <= F.date_add("pick_date", holding_days)
    )
    peak_high = F.array_max("in_period.high_price")
    peak_date = F.get(
        "in_period.bar_date", F.array_position("in_period.high_price", peak_high) - 1
    )
    return filled_df.withColumn("in_period", holding_period_highs).select(
        "ticker",
        "pick_date",
        "bar_date",
        "tier",
        "score",
        "close_price",
        peak_high.alias("peak_high"),
        peak_date.alias("peak_date"),
        percent_change(peak_high, F.col("close_price")).alias("peak_return_pct"),
    )
