SELECT grouping(ticker) = 1 AS is_total, ticker, count(*) AS stored_rows,
       count(DISTINCT (ticker, bar_date)) FILTER (bar_date IS NOT NULL) AS bar_count,
       count(DISTINCT ticker) AS ticker_count, min(bar_date) AS first_date, max(bar_date) AS last_date
FROM price_history
GROUP BY ROLLUP (ticker)
