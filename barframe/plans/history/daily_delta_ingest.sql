SELECT * EXCLUDE (fetch_span, fetched_at) FROM {vendor_bars} WHERE fetch_span = '5d' AND bar_date IS NOT NULL
