SELECT * EXCLUDE (side) FROM {ledger_sides} WHERE side = 'table'
EXCEPT
SELECT * EXCLUDE (side) FROM {ledger_sides} WHERE side = 'file'
