"""Technical indicators over daily bars, applied with ``apply_layers(bars_df, rsi(), cci(), ...)``.

The input must have one bar per series and date. Lookback periods count bars, not days, and rolling
values are null unless the window is complete. All indicators use native window functions, so any
combination shares one shuffle, and Spark prunes the indicators that a query does not select.
"""

from collections.abc import Iterable
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barframe.functions.layers import Layers, merge_layers
from barframe.functions.numbers import above, is_below, finite, holds, percent, total
from barframe.functions.series import BY_TICKER, SeriesSpec
from barframe.functions.smoothing import (
    zero_seeded_average,
    exponential_average,
    weight_of_span,
)

# Standard lookback periods, in bars.
SMA_PERIODS = (20, 50, 200)
MACD_SPANS = (12, 26, 9)
RSI_PERIOD = 14
WILLIAMS_PERIOD = 14
MFI_PERIOD = 14
CCI_PERIOD = 20
VOLUME_PERIOD = 20

CCI_SCALE = 0.015
SURGE_FACTOR = Fraction(3, 2)

INDICATORS = (
    "sma20",
    "sma50",
    "sma200",
    "macd",
    "macd_signal",
    "rsi",
    "williams_r",
    "mfi",
    "cci",
    "obv",
    "ad_line",
)
MOMENTUM_INDICATORS = ("rsi", "macd", "macd_signal", "williams_r", "cci")
# State columns needed to compute MACD and RSI incrementally.
SMOOTHING_STATE = (
    "ema12",
    "ema26",
    "macd_signal",
    "average_gain",
    "average_loss",
    "changes_seen",
)

_SMA_CHUNK_BARS = 25


def all_indicators(series: SeriesSpec = BY_TICKER) -> Layers:
    """Compute all ``INDICATORS`` with their standard lookback periods."""
    return merge_layers(
        *(indicator(series=series) for indicator in (sma, momentum, mfi, obv, ad_line))
    )


def momentum(series: SeriesSpec = BY_TICKER, resume_on: str | None = None) -> Layers:
    """Compute the ``MOMENTUM_INDICATORS`` used by the tier rules.

    ``resume_on`` names a date column for resuming a series without its earlier history. Where it
    is not null, the bar on that date must have a price change and include its ``SMOOTHING_STATE``.
    MACD and RSI resume from that bar and are null before it.
    """
    smoothed_indicators = (
        indicator(series=series, resume_on=resume_on) for indicator in (macd, rsi)
    )
    return merge_layers(
        *smoothed_indicators, williams_r(series=series), cci(series=series)
    )


def sma(lengths: Iterable[int] = SMA_PERIODS, series: SeriesSpec = BY_TICKER) -> Layers:
    """Compute ``sma<n>``, the simple moving average of the last ``n`` closes, for each length.

    Spark recomputes a sliding window sum for every row, so long windows are built from the sums of
    short chunks. Unlike subtracting cumulative sums, this leaves no rounding error from past outliers.
    """
    close = F.col("close_price")
    chunk_sums = {}
    lagged_sums = {}
    averages = {}
    for length in lengths:
        chunks = []
        for offset in range(0, length, _SMA_CHUNK_BARS):
            size = min(_SMA_CHUNK_BARS, length - offset)
            window = series.last(size)
            chunk_col = f"_closes{size}"
            lagged_col = f"_closes{size}_from{offset}"
            if chunk_col not in chunk_sums:
                chunk_sums[chunk_col] = F.when(
                    F.count(close).over(window) == size, F.sum(close).over(window)
                )
            lagged_sums[lagged_col] = series.previous(chunk_col, offset)
            chunks.append(F.col(lagged_col))
        averages[f"sma{length}"] = finite(total(chunks)) / length
    return [chunk_sums, lagged_sums, averages]


def macd(
    spans: tuple[int, int, int] = MACD_SPANS,
    series: SeriesSpec = BY_TICKER,
    resume_on: str | None = None,
) -> Layers:
    """Compute ``ema<fast>`` and ``ema<slow>`` of the close, their difference ``macd`` and its EMA ``macd_signal``."""
    fast, slow, signal = spans
    ema_layers = [
        exponential_average(
            name,
            resume_from_state(name, F.col("close_price"), series, resume_on),
            weight_of_span(span),
            series,
        )
        for name, span in ((f"ema{fast}", fast), (f"ema{slow}", slow))
    ]
    macd_line = finite(F.col(f"ema{fast}") - F.col(f"ema{slow}"))
    alpha = weight_of_span(signal)
    weighted_macd = resume_from_state(
        "macd_signal", alpha * macd_line, series, resume_on
    )
    signal_line = zero_seeded_average("macd_signal", weighted_macd, alpha, series)
    return merge_layers(*ema_layers) + merge_layers([{"macd": macd_line}], signal_line)


def rsi(
    length: int = RSI_PERIOD,
    series: SeriesSpec = BY_TICKER,
    resume_on: str | None = None,
) -> Layers:
    """Compute the relative strength index ``rsi``: smoothed gains as a percentage of smoothed gains plus losses.

    The result is null until there are ``length`` close-to-close changes and at least one is nonzero.
    """
    change = F.col("_change")
    avg_gain = F.col("average_gain")
    avg_loss = F.col("average_loss")
    ema_inputs = {
        "average_gain": (F.abs(change) + change) / 2,
        "average_loss": (F.abs(change) - change) / 2,
    }
    ema_layers = [
        exponential_average(
            name, resume_from_state(name, expr, series, resume_on), 1 / length, series
        )
        for name, expr in ema_inputs.items()
    ]
    count_increment = resume_from_state(
        "changes_seen", change.isNotNull().cast("long"), series, resume_on
    )
    change_layers = [
        _close_change(series),
        {"changes_seen": F.sum(count_increment).over(series.so_far)},
    ]
    rsi_value = F.when(
        F.col("changes_seen") >= length, finite(percent(avg_gain, avg_gain + avg_loss))
    )
    return [*merge_layers(change_layers, *ema_layers), {"rsi": rsi_value}]


def williams_r(length: int = WILLIAMS_PERIOD, series: SeriesSpec = BY_TICKER) -> Layers:
    """Compute Williams %R as ``williams_r``: 0 for a close at the window's high, -100 at its low."""
    high = F.col("high_price")
    low = F.col("low_price")
    highest_high = F.col("_highest")
    window = series.last(length)
    aggregates = {
        "_highest": F.max(high),
        "_lowest": F.min(low),
        "_ranges": F.count(high - low),
    }
    percent_r = percent(
        F.col("close_price") - highest_high, highest_high - F.col("_lowest")
    )
    return [
        {name: aggregate.over(window) for name, aggregate in aggregates.items()},
        {"williams_r": F.when(F.col("_ranges") == length, finite(percent_r))},
    ]


def mfi(length: int = MFI_PERIOD, series: SeriesSpec = BY_TICKER) -> Layers:
    """Compute the money flow index ``mfi``: positive flow as a percentage of positive plus negative flow.

    A window with no negative money flow returns null, not 100.
    """
    typical_price = _typical_price()
    change = F.col("_typical_move")
    window = series.last(length)
    money_flow = typical_price * F.col("volume")
    inflow = F.when(above(change, 0), money_flow).otherwise(0.0)
    outflow = F.when(is_below(change, 0), money_flow).otherwise(0.0)
    aggregates = {
        "_inflow": F.sum(inflow),
        "_outflow": F.sum(outflow),
        "_flows": F.count(inflow + outflow),
    }
    total_inflow = F.col("_inflow")
    total_outflow = F.col("_outflow")
    is_defined = (F.col("_flows") == length) & (total_outflow != 0)
    return [
        {"_typical_move": typical_price - series.previous(typical_price)},
        {name: aggregate.over(window) for name, aggregate in aggregates.items()},
        {
            "mfi": F.when(
                is_defined, finite(percent(total_inflow, total_inflow + total_outflow))
            )
        },
    ]


def cci(length: int = CCI_PERIOD, series: SeriesSpec = BY_TICKER) -> Layers:
    """Compute the commodity channel index ``cci`` from the typical price and its rolling mean.

    The mean absolute deviation depends on each window's own mean, so the window's prices are
    collected into an array. Unrolling the sum keeps it eligible for codegen and makes it null if
    any element is missing.
    """
    typical_price = _typical_price()
    window = series.last(length)
    abs_deviations = (
        f"abs(get(_typical_prices, {i}) - _typical_mean)" for i in range(length)
    )
    mean_deviation = F.expr(" + ".join(abs_deviations)) / length
    cci_value = F.try_divide(
        typical_price - F.col("_typical_mean"), CCI_SCALE * mean_deviation
    )
    has_variation = above(
        F.array_max("_typical_prices"), F.array_min("_typical_prices")
    )
    return [
        {
            "_typical_prices": F.collect_list(typical_price).over(window),
            "_typical_mean": F.avg(typical_price).over(window),
        },
        {"_cci": F.when(has_variation, cci_value)},
        {"cci": finite(F.col("_cci"))},
    ]


def obv(
    start: Literal["volume", "zero"] = "volume",
    name: str = "obv",
    series: SeriesSpec = BY_TICKER,
    resume_on: str | None = None,
) -> Layers:
    """Compute on-balance volume (cumulative volume signed by the change in close) and ``<name>_rising``.

    ``start`` seeds the total with the first bar's volume or zero. If a contributing volume is null,
    the total is null from that row onward.
    """
    change, volume = F.col("_change"), F.col("volume")
    signed_volume = (
        F.when(change > 0, volume)
        .when(change < 0, F.try_subtract(F.lit(0), volume))
        .otherwise(0)
    )
    increment = F.when(
        F.col("_is_first"), {"volume": volume, "zero": 0}[start]
    ).otherwise(signed_volume)
    increment = resume_from_state(name, increment, series, resume_on, before=0)
    has_no_nulls = F.count_if(increment.isNull()).over(series.so_far) == 0
    return [
        {**_close_change(series), "_is_first": series.previous(series.date).isNull()},
        {name: F.when(has_no_nulls, F.try_sum(increment).over(series.so_far))},
        {f"{name}_rising": F.col(name).isNotNull() & holds(signed_volume > 0)},
    ]


def ad_line(series: SeriesSpec = BY_TICKER, resume_on: str | None = None) -> Layers:
    """Compute the accumulation/distribution line ``ad_line``.

    This is cumulative volume weighted from -1 for a close at the low to 1 at the high. A bar with
    no range adds nothing. A null volume nulls ``ad_line`` on that row only; ``ad_total`` carries forward.
    """
    high, low, close, volume = map(
        F.col, ("high_price", "low_price", "close_price", "volume")
    )
    multiplier = F.coalesce(
        F.try_divide((close - low) - (high - close), high - low), F.lit(0.0)
    )
    return [
        {
            "ad_total": F.sum(
                resume_from_state("ad_total", multiplier * volume, series, resume_on)
            ).over(series.so_far)
        },
        {"ad_line": F.when(volume.isNotNull(), finite(F.col("ad_total")))},
    ]


def volume_surge(
    length: int = VOLUME_PERIOD,
    factor: Fraction = SURGE_FACTOR,
    series: SeriesSpec = BY_TICKER,
) -> Layers:
    """Compute ``volume_mean<length>`` and two flags for volume above ``factor`` times the rolling mean.

    ``is_surge`` requires a full window of non-null volumes; ``above_known_volumes`` uses whichever
    volumes are available. Volumes are summed in 32-bit halves, which avoids overflow and keeps the
    comparison exact at a fraction of the cost of decimals. Volume equal to the threshold is not a surge.
    """
    window = series.last(length)
    count = F.col("_volumes")
    halves = {
        "_upper_sum": F.shiftright("volume", 32),
        "_lower_sum": F.col("volume").bitwiseAND(2**32 - 1),
    }
    upper_excess, lower_excess = (
        half * count * factor.denominator - F.col(name) * factor.numerator
        for name, half in halves.items()
    )
    exceeds_threshold = holds(upper_excess * 2.0**32 + lower_excess > 0)
    mean = (F.col("_upper_sum") * 2.0**32 + F.col("_lower_sum")) / length
    sums = {name: F.sum(half).over(window) for name, half in halves.items()}
    return [
        {**sums, "_volumes": F.count("volume").over(window)},
        {
            f"volume_mean{length}": F.when(count == length, mean),
            "is_surge": (count == length) & exceeds_threshold,
            "above_known_volumes": exceeds_threshold,
        },
    ]


def lag_columns(columns: Iterable[str], series: SeriesSpec = BY_TICKER) -> Layers:
    """Lag each column by one row within its series, as ``<column>_prev``."""
    return [{f"{column}_prev": series.previous(column) for column in columns}]


def _typical_price() -> Column:
    return (F.col("high_price") + F.col("low_price") + F.col("close_price")) / 3


def _close_change(series: SeriesSpec) -> dict[str, Column]:
    return {"_change": F.col("close_price") - series.previous("close_price")}


def resume_from_state(
    state_col: str,
    values: Column,
    series: SeriesSpec,
    resume_on: str | None,
    before: int | None = None,
) -> Column:
    """Seed the input of a running calculation with the saved ``state_col`` value on the ``resume_on`` date."""
    if resume_on is None:
        return values
    date = F.col(series.date)
    resume_date = F.col(resume_on)
    return (
        F.when(date < resume_date, before)
        .when(date == resume_date, F.col(state_col))
        .otherwise(values)
    )
