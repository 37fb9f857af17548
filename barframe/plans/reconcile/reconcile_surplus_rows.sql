SELECT * EXCLUDE (side) FROM {ledger_sides} WHERE side = 'table'
EXCEPT ALL
SELECT * EXCLUDE (side) FROM {ledger_sides} WHERE side = 'file'
