SELECT ticker, bar_date,
       CASE WHEN count(close_price) OVER last20 = 20 THEN avg(close_price) OVER last20 END AS sma20,
       CASE WHEN count(close_price) OVER last50 = 50 THEN avg(close_price) OVER last50 END AS sma50,
       CASE WHEN count(close_price) OVER last200 = 200 THEN avg(close_price) OVER last200 END AS sma200
FROM {numbered_bars}
WINDOW last20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING),
       last50 AS (PARTITION BY ticker ORDER BY n ROWS 49 PRECEDING),
       last200 AS (PARTITION BY ticker ORDER BY n ROWS 199 PRECEDING)
