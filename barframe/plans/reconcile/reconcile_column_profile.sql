WITH counted AS (
    SELECT 'file' AS side, count(*) AS row_count, count(COLUMNS(* EXCLUDE (file_id))) FROM {delimited_file_load}
    UNION ALL
    SELECT 'table', count(*), count(COLUMNS(*)) FROM ledger_table
    UNION ALL
    SELECT 'unmatched', count(*), count(COLUMNS(*)) FROM {reconcile_file_to_table}
)
SELECT side, unnest(['entry_ref', 'instrument', 'trade_date', 'qty', 'amount', 'remark']) AS column_name,
       if(side = 'table', unnest(['string', 'string', 'date', 'bigint', 'decimal(18,2)', 'string']), 'string')
           AS data_type,
       row_count, unnest([entry_ref, instrument, trade_date, qty, amount, remark]) AS non_null_count
FROM counted
