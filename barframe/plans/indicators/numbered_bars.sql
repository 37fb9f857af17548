SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume,
       row_number() OVER series AS n,
       close_price - lag(close_price) OVER series AS change,
       (high_price + low_price + close_price) / 3 AS typical
FROM {bars}
WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)
