SELECT 'table' AS side, regexp_replace(COLUMNS(*)::VARCHAR, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM ledger_table
UNION ALL
SELECT 'file', * EXCLUDE (file_id) FROM {delimited_file_load}
