SELECT * FROM {ledger_sides} WHERE entry_ref IN (SELECT entry_ref FROM {reconcile_file_to_table})
