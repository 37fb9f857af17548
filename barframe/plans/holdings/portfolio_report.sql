WITH printed AS (
    SELECT *, [if(signbit(x), '-', '') || abs(x)::VARCHAR::DECIMAL(38, 2)::VARCHAR
               FOR x IN [yesterday_close, change_1_pct, close_7, change_7_pct, close_30, change_30_pct,
                         close_90, change_90_pct, close_180, change_180_pct, close_365, change_365_pct,
                         invested, pnl_pct]] AS t
    FROM {holdings_pnl} JOIN {trailing_returns} ON ticker = symbol
)
SELECT holding_id, account_id, symbol, today_close,
       change_1_pct, change_7_pct, change_30_pct, change_90_pct, change_180_pct, change_365_pct,
       pnl_pct, avg_cost AS average_buy_price, qty AS no_of_shares,
       t[1] || '(' || t[2] || '%)' AS yesterday_text,
       t[3] || '(' || t[4] || '%)' AS text_7,
       t[5] || '(' || t[6] || '%)' AS text_30,
       t[7] || '(' || t[8] || '%)' AS text_90,
       t[9] || '(' || t[10] || '%)' AS text_180,
       t[11] || '(' || t[12] || '%)' AS text_365,
       if(invested > 0, t[13] || '(' || t[14] || '%)', '0.00(0.00%)') AS invested_text
FROM printed
