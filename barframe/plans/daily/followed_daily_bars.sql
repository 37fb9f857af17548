SELECT * FROM {daily_history_merge} WHERE ticker IN (SELECT ticker FROM basket_members)
