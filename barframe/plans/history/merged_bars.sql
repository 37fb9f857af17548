SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume, basket_id,
       count(*) OVER (PARTITION BY ticker, bar_date) AS copies
FROM {finite_history}
WHERE bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY row_id) = 1
