WITH counted AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'table') AS table_count,
           count(*) FILTER (side = 'file') AS file_count
    FROM {ledger_sides}
    GROUP BY ALL
)
SELECT *, greatest(table_count - file_count, 0) AS table_surplus,
       CASE WHEN file_count = 0 THEN 'table_only' WHEN table_count = 0 THEN 'file_only'
            ELSE 'count_differs' END AS verdict
FROM counted
WHERE table_count <> file_count
