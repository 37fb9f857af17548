WITH printed AS (
    SELECT *, [coalesce(if(signbit(x), '-', '') || abs(x)::VARCHAR::DECIMAL(38, 2)::VARCHAR, 'N/A')
               FOR x IN [close_price, rsi, macd, williams_r, sma20, sma50, sma200, ad_line,
                         win_rate_pct, avg_win_pct]] AS t
    FROM {ticker_briefing}
)
SELECT ticker, tier,
       if(indicator_date IS NULL, 'N/A',
          printf('Price: %s, RSI: %s, MACD: %s, WM%%R: %s, SMA20: %s, SMA50: %s, SMA200: %s, A/D Line: %s',
                 t[1], t[2], t[3], t[4], t[5], t[6], t[7], t[8])) AS indicators_text,
       if(ticker IN (SELECT ticker FROM {latest_backtest}),
          printf('Win Rate: %s%%, Avg Win Return: %s%%', t[9], t[10]), 'N/A') AS backtest_text
FROM printed
