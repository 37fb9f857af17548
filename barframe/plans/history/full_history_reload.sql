SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume
FROM {vendor_bars}
WHERE fetch_span = '3y' AND bar_date IS NOT NULL AND ticker IN (SELECT ticker FROM basket_members)
QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, export_id DESC) = 1
    AND row_number() OVER (PARTITION BY export_id, bar_date ORDER BY line_no) = 1
