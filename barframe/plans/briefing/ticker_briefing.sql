WITH newest AS (
    SELECT ticker, bar_date AS indicator_date, close_price, rsi, macd, williams_r, sma20, sma50, sma200, ad_line
    FROM {indicator_log_load}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC, record_id DESC) = 1
)
SELECT *
FROM {current_shortlist}
JOIN {tier_transitions} USING (ticker)
LEFT JOIN newest USING (ticker)
LEFT JOIN (SELECT ticker, win_rate_pct, avg_win_pct FROM {latest_backtest}) USING (ticker)
