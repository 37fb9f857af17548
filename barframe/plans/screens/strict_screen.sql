SELECT ticker, bar_date, rsi, macd, macd_signal, williams_r, cci
FROM {tiered_bars}
WHERE rsi_flag AND williams_flag AND macd_flag AND cci_flag
