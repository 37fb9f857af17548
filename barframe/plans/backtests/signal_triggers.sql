SELECT ticker, bar_date, signal_name, s.close_price, (peak_high > s.close_price) IS TRUE AS winning_trigger
FROM {signal_setups} AS s
JOIN {forward_peak_return} USING (ticker, bar_date)
JOIN {warmup_start} USING (ticker)
WHERE bar_date >= start_date
WINDOW last20 AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
QUALIFY bar_date > start_date AND signal_name IS NOT NULL
    AND rsi_prev + macd_prev + williams_r_prev + cci_prev IS NOT NULL
    AND (cci_flag OR obv_rising
         OR (count(*) OVER last20 = 20 AND 2 * volume * count(volume) OVER last20 > 3 * sum(volume) OVER last20))
