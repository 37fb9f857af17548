SELECT * FROM {history_upsert} WHERE ticker IN (SELECT ticker FROM basket_members)
