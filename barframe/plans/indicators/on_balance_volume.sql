WITH steps AS (
    SELECT *, CASE WHEN change > 0 THEN volume WHEN change < 0 THEN -volume ELSE 0 END AS step
    FROM {numbered_bars}
), totals AS (
    SELECT ticker, bar_date, first_value(volume) OVER so_far AS first_volume,
           CASE WHEN count(step) OVER so_far = n THEN sum(step) OVER so_far END AS balance
    FROM steps
    WINDOW so_far AS (PARTITION BY ticker ORDER BY n)
)
SELECT ticker, bar_date, CAST(first_volume + balance AS BIGINT) AS obv, CAST(balance AS BIGINT) AS obv_from_zero
FROM totals
