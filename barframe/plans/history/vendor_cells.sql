WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM vendor_exports
), numbered AS (
    SELECT export_id, fetch_span, fetched_at, regexp_replace(file_name, '\.csv$', '') AS ticker,
           string_split(lines[1], ',') AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
)
SELECT *, string_split(line, ',') AS cells
FROM numbered
WHERE line_no > 1 AND line <> '' AND split_part(line, ',', 1) NOT IN ('Ticker', 'Date')
