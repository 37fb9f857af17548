-- Each file's copy of a ticker as a series of its own.
SELECT basket_id || ':' || h.ticker AS ticker, h.ticker AS stored_ticker, h.* EXCLUDE (ticker)
FROM {finite_history} AS h
WHERE bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY basket_id, h.ticker, bar_date ORDER BY row_id) = 1
