WITH lines AS (
    SELECT h.*, b.close_price AS winning_close,
           h.bar_date - lag(h.bar_date) OVER (PARTITION BY h.basket_id, h.ticker ORDER BY h.bar_date) AS gap
    FROM {finite_history} AS h LEFT JOIN {merged_bars} AS b USING (ticker, bar_date)
)
SELECT basket_id, ticker, count(*) AS stored_rows, count(*) - count(bar_date) AS undated_rows,
       count(bar_date) - count(DISTINCT bar_date) AS repeated_rows,
       count(*) FILTER (open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
                        OR volume IS NULL) AS incomplete_rows,
       count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
                        OR volume < 0 OR high_price < low_price) AS inconsistent_rows,
       count(*) FILTER (close_price <> winning_close) AS conflicting_rows,
       CAST(max(nullif(gap, 0)) AS INTEGER) AS longest_gap_days
FROM lines
GROUP BY ALL
