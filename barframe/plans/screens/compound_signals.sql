SELECT ticker, bar_date, signal_name, cci_flag, obv_rising, is_surge
FROM {signal_setups}
WHERE signal_name IS NOT NULL AND (cci_flag OR obv_rising OR is_surge)
