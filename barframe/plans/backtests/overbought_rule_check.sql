WITH changes AS (
    SELECT ticker, bar_date,
           (lead(close_price, 1) OVER series - close_price) / nullif(close_price, 0) * 100 AS change_1,
           (lead(close_price, 2) OVER series - close_price) / nullif(close_price, 0) * 100 AS change_2
    FROM {bars}
    WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT tier, (williams_r > -20 + 1e-9) IS TRUE AS is_overbought, count(*) AS total_picks,
       100 * avg((change_1 < 0)::INTEGER) AS fell_1_pct, avg(change_1) AS avg_change_1_pct,
       100 * avg((change_2 < 0)::INTEGER) AS fell_2_pct, avg(change_2) AS avg_change_2_pct
FROM {historical_picks} JOIN changes USING (ticker, bar_date)
GROUP BY ALL
