SELECT DATE '2025-06-27' AS run_date, replace(s.tier, ' ', '_') AS tier_folder,
       i.* EXCLUDE (open_price, high_price, low_price, volume)
FROM {indicator_table} AS i JOIN {latest_snapshot} AS s ON s.ticker = i.ticker
WHERE s.tier <> 'None'
