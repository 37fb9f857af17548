-- bars: per_file_bars
WITH kept AS (
    SELECT stored_ticker, bar_date, rsi, williams_r, macd, macd_signal
    FROM {per_file_bars}
    JOIN {macd_lines} USING (ticker, bar_date)
    JOIN {relative_strength_index} USING (ticker, bar_date)
    JOIN {williams_percent_r} USING (ticker, bar_date)
    QUALIFY row_number() OVER (PARTITION BY stored_ticker, bar_date ORDER BY row_id) = 1
)
SELECT stored_ticker AS ticker, bar_date, ['None', 'Silver Pick', 'Golden Pick', 'Diamond Pick'][1
    + ((rsi >= 55 - 1e-9 AND rsi > lag(rsi) OVER series + 1e-9) IS TRUE)::INTEGER
    + ((williams_r >= -22 - 1e-9 AND williams_r > lag(williams_r) OVER series + 1e-9) IS TRUE)::INTEGER
    + ((macd > macd_signal + 1e-9 AND macd > lag(macd) OVER series + 1e-9) IS TRUE)::INTEGER] AS tier
FROM kept
WINDOW series AS (PARTITION BY stored_ticker ORDER BY bar_date)
