"""Build the briefing on shortlisted tickers from the tier, indicator and backtest logs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.numbers import finite, holds, total
from barframe.functions.text import fill_not_available, two_decimals
from barframe.operators.keyed import last_per_key, top_n_per_key
from barframe.operators.tier_moves import (
    UPGRADES,
    count_upgrades,
    get_picks_on_latest_date,
    tier_records,
    write_order,
)
from barframe.rules import DIAMOND, GOLDEN, PICK_METRICS, SILVER
from barframe.schemas import BAR_KEY_COLUMNS

# Indicator columns included in the briefing, mapped to their display labels.
INDICATOR_LABELS = {
    "close_price": "Price",
    "rsi": "RSI",
    "macd": "MACD",
    "williams_r": "WM%R",
    "sma20": "SMA20",
    "sma50": "SMA50",
    "sma200": "SMA200",
    "ad_line": "A/D Line",
}
BRIEFING_COLUMNS = (
    *BAR_KEY_COLUMNS,
    "tier",
    *UPGRADES,
    "indicator_date",
    *INDICATOR_LABELS,
    "win_rate_pct",
    "avg_win_pct",
)


@dataclass(frozen=True)
class CandidateRules:
    """Thresholds for classifying a ticker in the briefing as overbought or preferred."""

    overbought_above: float = -20
    win_rate_above: float = 60
    min_upgrades: int = 1


def get_latest_pick_metrics(backtest_log: DataFrame) -> DataFrame:
    """Return one row of pick metrics per ticker, chosen by latest run, then latest year, then first tier by name."""
    sort_columns = [
        F.desc_nulls_last("run_date"),
        F.desc_nulls_last("pick_year"),
        F.asc_nulls_last("tier"),
        F.desc_nulls_last("record_id"),
    ]
    latest = top_n_per_key(
        backtest_log.filter(F.col("metric_type") == PICK_METRICS),
        ["ticker"],
        sort_columns,
        1,
    )
    rates = [
        finite(F.col(name)).alias(name) for name in ("win_rate_pct", "avg_win_pct")
    ]
    return latest.select(
        "ticker", "run_date", "tier", "pick_year", "total_picks", *rates
    )


def get_latest_indicators(indicator_log: DataFrame) -> DataFrame:
    """Return the briefing indicators from each ticker's latest record, with its date as ``indicator_date``."""
    indicators = indicator_log.select("record_id", *BAR_KEY_COLUMNS, *INDICATOR_LABELS)
    latest = last_per_key(indicators, ["ticker"], F.struct("bar_date", write_order()))
    return latest.select(
        "ticker", F.col("bar_date").alias("indicator_date"), *INDICATOR_LABELS
    )


def build_ticker_briefing(
    tier_log: DataFrame, indicator_log: DataFrame, backtest_log: DataFrame
) -> DataFrame:
    """Return the ``BRIEFING_COLUMNS`` and ``has_backtest`` for each pick on the tier log's latest date.

    Each log is reduced to one row per ticker before it is joined. Values missing from a log are null.
    """
    metrics = get_latest_pick_metrics(backtest_log).withColumn(
        "has_backtest", F.lit(True)
    )
    return (
        get_picks_on_latest_date(tier_log)
        .join(count_upgrades(tier_records(tier_log)), "ticker")
        .join(get_latest_indicators(indicator_log), "ticker", "left")
        .join(
            metrics.select("ticker", "win_rate_pct", "avg_win_pct", "has_backtest"),
            "ticker",
            "left",
        )
        .select(*BRIEFING_COLUMNS, holds(F.col("has_backtest")).alias("has_backtest"))
    )


def screen_candidates(
    briefing: DataFrame, rules: CandidateRules = CandidateRules()
) -> DataFrame:
    """Drop overbought Diamond picks, and add ``upgrades``, ``is_preferred`` and ``above_sma200``.

    A preferred ticker is Silver or Golden, is not overbought, and passes the win rate and upgrade thresholds.
    """
    tier = F.col("tier")
    upgrades = total(map(F.col, UPGRADES))
    is_overbought = F.col("williams_r") > rules.overbought_above
    has_track_record = (F.col("win_rate_pct") > rules.win_rate_above) & (
        upgrades >= rules.min_upgrades
    )
    return briefing.filter(~holds((tier == DIAMOND) & is_overbought)).withColumns(
        {
            "upgrades": upgrades,
            "is_preferred": holds(
                tier.isin(SILVER, GOLDEN) & has_track_record & ~is_overbought
            ),
            "above_sma200": holds(F.col("close_price") > F.col("sma200")),
        }
    )


def with_briefing_text(briefing: DataFrame) -> DataFrame:
    """Add ``indicators_text`` and ``backtest_text``, showing missing values as ``N/A``."""
    indicators_text = F.concat_ws(
        ", ",
        *(
            _format_labelled_value(label, name)
            for name, label in INDICATOR_LABELS.items()
        ),
    )
    backtest_text = F.concat_ws(
        ", ",
        _format_labelled_value("Win Rate", "win_rate_pct", "%"),
        _format_labelled_value("Avg Win Return", "avg_win_pct", "%"),
    )
    return briefing.withColumns(
        {
            "indicators_text": fill_not_available(
                F.when(F.col("indicator_date").isNotNull(), indicators_text)
            ),
            "backtest_text": fill_not_available(
                F.when(F.col("has_backtest"), backtest_text)
            ),
        }
    )


def _format_labelled_value(label: str, column_name: str, unit: str = "") -> Column:
    return F.concat(
        F.lit(f"{label}: "),
        fill_not_available(two_decimals(F.col(column_name))),
        F.lit(unit),
    )
