-- Reads each file as a run of cells, each followed by a comma or a line end.
WITH scanned AS (
    SELECT file_id, regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
                                       '(?s)("([^"\\]|\\.)*"|[^,\n]*?)(,|\r?\n)') AS tokens
    FROM ledger_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM scanned
), cells AS (
    SELECT file_id, n, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
           count(*) FILTER (NOT ends_with(token, ',')) OVER (
               PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens
), records AS (
    SELECT file_id, record_no,
           list(if(cell LIKE '"%"', regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g'), cell) ORDER BY n) AS cells
    FROM cells
    GROUP BY ALL
    HAVING count(*) > 1 OR min(cell) <> ''
), headed AS (
    SELECT *, first_value(cells) OVER file AS header
    FROM records
    WINDOW file AS (PARTITION BY file_id ORDER BY record_no)
    QUALIFY row_number() OVER file > 1
), bound AS (
    SELECT file_id,
           [if(cell IN ('NULL', 'null', ''), NULL,
               regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            FOR cell IN [cells[list_position(header, name)]
                         FOR name IN ['entry_ref', 'instrument', 'trade_date', 'qty', 'amount', 'remark']]] AS c
    FROM headed
    WHERE len(cells) <= len(header)
)
SELECT file_id, c[1] AS entry_ref, c[2] AS instrument, c[3] AS trade_date, c[4] AS qty, c[5] AS amount,
       c[6] AS remark
FROM bound
