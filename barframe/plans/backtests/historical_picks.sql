SELECT ticker, bar_date, pick_year, tier, score, conditions, close_price, rsi, macd, macd_signal, williams_r, cci,
       peak_high, peak_date, peak_return_pct
FROM {tested_bars}
WHERE tier <> 'None'
