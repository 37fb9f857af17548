WITH bound AS (
    SELECT *, [regexp_extract(cells[list_position(header[2:], name) + 1],
                              '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
               FOR name IN ['Open', 'High', 'Low', 'Close', 'Volume']] AS texts
    FROM {vendor_cells} AS c LEFT JOIN {utc_dates} AS d ON d.date_text = c.cells[1]
), typed AS (
    SELECT *, [CASE WHEN isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS numbers
    FROM bound
)
SELECT export_id, fetch_span, fetched_at, CAST(line_no AS INTEGER) AS line_no, ticker, bar_date,
       numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
       CASE WHEN numbers[5] = floor(numbers[5]) THEN try_cast(texts[5] AS BIGINT) END AS volume
FROM typed
