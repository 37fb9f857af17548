SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume,
       sma20, sma50, sma200, macd, macd_signal, rsi, williams_r, mfi, cci, obv, ad_line
FROM {numbered_bars}
JOIN {moving_averages} USING (ticker, bar_date)
JOIN {macd_lines} USING (ticker, bar_date)
JOIN {relative_strength_index} USING (ticker, bar_date)
JOIN {williams_percent_r} USING (ticker, bar_date)
JOIN {money_flow_index} USING (ticker, bar_date)
JOIN {commodity_channel_index} USING (ticker, bar_date)
JOIN {on_balance_volume} USING (ticker, bar_date)
JOIN {accumulation_distribution} USING (ticker, bar_date)
