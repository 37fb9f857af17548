WITH offers AS (
    SELECT * FROM {merged_bars}
    UNION ALL BY NAME
    SELECT * FROM {vendor_bars} WHERE fetch_span = '5d' AND bar_date IS NOT NULL
), aged AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC NULLS LAST, export_id DESC, line_no DESC) AS age
    FROM offers
)
SELECT ticker, bar_date,
       arg_min(open_price, age) AS open_price, arg_min(high_price, age) AS high_price,
       arg_min(low_price, age) AS low_price, arg_min(close_price, age) AS close_price,
       arg_min(volume, age) AS volume
FROM aged
GROUP BY ALL
