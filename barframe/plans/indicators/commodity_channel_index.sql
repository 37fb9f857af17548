WITH windows AS (
    SELECT ticker, bar_date, typical, list(typical) OVER last20 AS prices, avg(typical) OVER last20 AS mean
    FROM {numbered_bars}
    WINDOW last20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
)
SELECT ticker, bar_date,
       CASE WHEN list_count(prices) = 20 AND list_max(prices) - list_min(prices) > 1e-9
            THEN (typical - mean) / (0.015 * list_avg([abs(price - mean) FOR price IN prices])) END AS cci
FROM windows
