SELECT ticker, bar_date, ema12, ema26, ema12 - ema26 AS macd, macd_signal FROM {smoothed_bars}
