WITH starts AS (
    SELECT ticker, min(bar_date) AS start_date
    FROM {indicator_table}
    WHERE sma200 + rsi + mfi + macd + williams_r + cci IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, start_date, count(*) FILTER (bar_date > start_date) AS bars_after
FROM starts JOIN {bars} USING (ticker)
GROUP BY ALL
