SELECT * FROM {history_upsert}
