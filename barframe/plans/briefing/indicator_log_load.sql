WITH objects AS (
    SELECT record_id, CASE WHEN json_valid(record_json) THEN record_json ELSE 'null' END::JSON AS j
    FROM indicator_log
), fields AS (
    SELECT *, [regexp_extract(t, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
               FOR t IN json_extract_string(j, ['/Close', '/RSI', '/MACD', '/Williams_%R', '/SMA20', '/SMA50',
                                                '/SMA200', '/AD_Line', '/Volume', '/OBV'])] AS texts
    FROM objects
), typed AS (
    SELECT *, [CASE WHEN isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS numbers,
           try_cast(regexp_extract(j ->> 'Date', '^\d{4}-\d\d-\d\d$') AS DATE) AS bar_date
    FROM fields
)
SELECT record_id, j ->> 'Ticker' AS ticker, bar_date,
       numbers[1] AS close_price, numbers[2] AS rsi, numbers[3] AS macd, numbers[4] AS williams_r,
       numbers[5] AS sma20, numbers[6] AS sma50, numbers[7] AS sma200, numbers[8] AS ad_line,
       CASE WHEN numbers[9] = floor(numbers[9]) THEN try_cast(texts[9] AS BIGINT) END AS volume,
       CASE WHEN numbers[10] = floor(numbers[10]) THEN try_cast(texts[10] AS BIGINT) END AS obv,
       j ->> 'Recommendation' AS tier
FROM typed
WHERE json_type(j, '/Ticker') = 'VARCHAR' AND bar_date IS NOT NULL
