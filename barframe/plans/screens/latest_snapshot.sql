SELECT ticker, bar_date, close_price, rsi, macd, macd_signal, williams_r, cci,
       rsi_prev, macd_prev, williams_r_prev, cci_prev, score, tier, conditions
FROM {tiered_bars}
WHERE is_latest
