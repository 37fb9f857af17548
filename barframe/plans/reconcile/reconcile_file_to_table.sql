SELECT entry_ref, instrument, trade_date, qty, amount, remark
FROM {reconcile_row_counts}
WHERE table_count = 1 AND file_count = 0
