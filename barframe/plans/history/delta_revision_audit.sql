SELECT ticker, bar_date, CASE WHEN o.copies IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       concat_ws(',',
           CASE WHEN n.open_price IS DISTINCT FROM o.open_price THEN 'open_price' END,
           CASE WHEN n.high_price IS DISTINCT FROM o.high_price THEN 'high_price' END,
           CASE WHEN n.low_price IS DISTINCT FROM o.low_price THEN 'low_price' END,
           CASE WHEN n.close_price IS DISTINCT FROM o.close_price THEN 'close_price' END,
           CASE WHEN n.volume IS DISTINCT FROM o.volume THEN 'volume' END) AS changed_columns,
       o.close_price AS old_close, n.close_price AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM {history_upsert} AS n LEFT JOIN {merged_bars} AS o USING (ticker, bar_date)
WHERE change_type = 'insert' OR changed_columns <> ''
