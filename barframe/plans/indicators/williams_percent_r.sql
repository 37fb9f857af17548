SELECT ticker, bar_date,
       CASE WHEN count(high_price) OVER last14 = 14 AND count(low_price) OVER last14 = 14
            THEN -100 * (max(high_price) OVER last14 - close_price)
                 / nullif(max(high_price) OVER last14 - min(low_price) OVER last14, 0) END AS williams_r
FROM {numbered_bars}
WINDOW last14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
