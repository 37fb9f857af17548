-- bars: history_upsert
SELECT * FROM {indicator_table}
