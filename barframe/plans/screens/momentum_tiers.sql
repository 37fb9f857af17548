SELECT ticker, bar_date, rsi_flag, williams_flag, macd_flag, cci_flag, score, tier, conditions FROM {tiered_bars}
