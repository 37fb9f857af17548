-- Each basket's upserted copy of a ticker that it lists, as a series of its own.
WITH offers AS (
    SELECT * EXCLUDE (row_id, stored_ticker, basket_id) FROM {per_file_bars}
    UNION ALL BY NAME
    SELECT d.* REPLACE (basket_id || ':' || ticker AS ticker)
    FROM {clean_delta} AS d JOIN (SELECT DISTINCT delta_id, basket_id FROM price_delta) USING (delta_id)
), aged AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC NULLS LAST, delta_id DESC) AS age FROM offers
)
SELECT ticker, bar_date,
       arg_min(open_price, age) AS open_price, arg_min(high_price, age) AS high_price,
       arg_min(low_price, age) AS low_price, arg_min(close_price, age) AS close_price,
       arg_min(volume, age) AS volume
FROM aged
WHERE ticker IN (SELECT basket_id || ':' || ticker FROM basket_members)
GROUP BY ALL
