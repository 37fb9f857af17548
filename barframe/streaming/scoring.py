"""Sequential momentum scoring of the few bars in a tail, for use inside a state update function.

A state update function cannot use Spark window functions, so the definitions in ``functions.indicators`` are
reimplemented here as recurrences. Missing values are NaN, which fails every comparison just as null does.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import isfinite, isnan, nan

from barframe.functions.indicators import (
    CCI_PERIOD,
    CCI_SCALE,
    MACD_SPANS,
    RSI_PERIOD,
    SMOOTHING_STATE,
    WILLIAMS_PERIOD,
)
from barframe.functions.numbers import above, at_least, is_below
from barframe.functions.smoothing import weight_of_span
from barframe.rules import MomentumRules

_FAST, _SLOW, _SIGNAL = map(weight_of_span, MACD_SPANS)
_SMOOTHING_FACTORS = {
    "ema12": _FAST,
    "ema26": _SLOW,
    "average_gain": 1 / RSI_PERIOD,
    "average_loss": 1 / RSI_PERIOD,
}
_HLC_COLUMNS = ("high_price", "low_price", "close_price")

Averages = dict[str, float]


def score_bars(
    bars: Sequence[Mapping], resume_index: int | None, rules: MomentumRules
) -> dict[int, tuple[int, Averages]]:
    """Return the score and ``SMOOTHING_STATE`` of each bar after ``resume_index``, keyed by index.

    The bar at ``resume_index`` must have a price change and include its smoothing state. If ``resume_index`` is
    None, the bars are treated as a complete series.
    """
    highs, lows, closes = (
        [float(bar.get(name, nan)) for bar in bars] for name in _HLC_COLUMNS
    )
    typical_prices = [
        (high + low + close) / 3 for high, low, close in zip(highs, lows, closes)
    ]
    saved_state = (
        None
        if resume_index is None
        else {
            name: float(bars[resume_index].get(name, nan)) for name in SMOOTHING_STATE
        }
    )
    scored = {}
    prev_rsi = nan
    prev_williams = nan
    prev_macd = nan
    for index, averages in _iter_smoothed_averages(
        closes, resume_index or 0, saved_state
    ):
        gain = averages["average_gain"]
        loss = averages["average_loss"]
        end = index + 1
        rsi = (
            _safe_divide(gain, gain + loss) * 100
            if averages["changes_seen"] >= RSI_PERIOD
            else nan
        )
        williams = _williams_r(
            _trailing_window(highs, end, WILLIAMS_PERIOD),
            _trailing_window(lows, end, WILLIAMS_PERIOD),
            closes[index],
        )
        macd = averages["ema12"] - averages["ema26"]
        flags = (
            at_least(rsi, rules.rsi_min) and above(rsi, prev_rsi),
            at_least(williams, rules.williams_min) and above(williams, prev_williams),
            above(macd, averages["macd_signal"]) and above(macd, prev_macd),
            rules.count_cci
            and is_below(
                abs(_cci(_trailing_window(typical_prices, end, CCI_PERIOD))),
                rules.cci_limit,
            ),
        )
        if index != resume_index:
            scored[index] = sum(flags), averages
        prev_rsi = rsi
        prev_williams = williams
        prev_macd = macd
    return scored


def _iter_smoothed_averages(
    closes: Sequence[float], start: int, saved_state: Averages | None
) -> Iterator[tuple[int, Averages]]:
    """Yield ``(index, averages)`` from ``start`` onward. ``saved_state``, if given, holds the averages at ``start``."""
    if saved_state:
        yield start, saved_state
    averages = dict(
        saved_state
        or dict.fromkeys(_SMOOTHING_FACTORS, nan)
        | {"macd_signal": 0.0, "changes_seen": 0.0}
    )
    last_valid_index = dict.fromkeys(_SMOOTHING_FACTORS, start)
    for index in range(start + bool(saved_state), len(closes)):
        close = closes[index]
        change = close - closes[index - 1] if index else nan
        inputs = (close, close, (abs(change) + change) / 2, (abs(change) - change) / 2)
        for (name, alpha), value in zip(_SMOOTHING_FACTORS.items(), inputs):
            if not isnan(value):
                decay = (1 - alpha) ** (index - last_valid_index[name])
                residual = (
                    0
                    if isnan(averages[name])
                    else decay / (decay + alpha) * (value - averages[name])
                )
                averages[name], last_valid_index[name] = value - residual, index
        if isfinite(macd := averages["ema12"] - averages["ema26"]):
            averages["macd_signal"] += _SIGNAL * (macd - averages["macd_signal"])
        averages["changes_seen"] += not isnan(change)
        yield index, dict(averages)


def _trailing_window(values: Sequence[float], end: int, length: int) -> Sequence[float]:
    """Return the ``length`` values before ``end``, or ``[nan]`` if the window is incomplete or contains NaN."""
    window = values[max(end - length, 0) : end]
    return window if len(window) == length and not any(map(isnan, window)) else [nan]


def _williams_r(highs: Sequence[float], lows: Sequence[float], close: float) -> float:
    return _safe_divide(close - max(highs), max(highs) - min(lows)) * 100


def _cci(typical_prices: Sequence[float]) -> float:
    mean = sum(typical_prices) / len(typical_prices)
    deviation = sum(abs(price - mean) for price in typical_prices) / len(typical_prices)
    return (
        _safe_divide(typical_prices[-1] - mean, CCI_SCALE * deviation)
        if above(max(typical_prices), min(typical_prices))
        else nan
    )


def _safe_divide(numerator: float, denominator: float) -> float:
    return (
        numerator / denominator
        if denominator and isfinite(numerator / denominator)
        else nan
    )
