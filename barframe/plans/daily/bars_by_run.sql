-- Each listed ticker's upserted bars as each run saw them, as a series of its own.
WITH offers AS (
    SELECT *, DATE '2025-06-24' + unnest([0, 1, 2, 3]) AS run_date
    FROM (SELECT * FROM {merged_bars} UNION ALL BY NAME SELECT * FROM {clean_delta})
    WHERE ticker IN (SELECT ticker FROM basket_members)
), aged AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC NULLS LAST, delta_id DESC) AS age
    FROM offers
    WHERE fetched_at IS NULL OR fetched_at::DATE <= run_date
)
SELECT run_date || ':' || ticker AS ticker, bar_date,
       arg_min(open_price, age) AS open_price, arg_min(high_price, age) AS high_price,
       arg_min(low_price, age) AS low_price, arg_min(close_price, age) AS close_price,
       arg_min(volume, age) AS volume
FROM aged
GROUP BY ALL
