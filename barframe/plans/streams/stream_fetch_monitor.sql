WITH days AS (
    SELECT basket_id, CAST(fetched_at AS DATE) AS fetch_date, count(DISTINCT delta_id) AS delta_rows,
           count(DISTINCT delta_id) FILTER (bar_date IS NULL) AS undated_rows,
           list(DISTINCT ticker) AS heard, max(fetched_at) AS last_fetched_at
    FROM price_delta LEFT JOIN {utc_dates} USING (date_text)
    GROUP BY ALL
)
SELECT basket_id, fetch_date, delta_rows, undated_rows, len(heard) AS tickers,
       (SELECT count(DISTINCT ticker) FROM basket_members AS m
        WHERE m.basket_id = d.basket_id AND NOT list_contains(heard, ticker)) AS missing_tickers,
       last_fetched_at
FROM days AS d
