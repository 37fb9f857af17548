SELECT * FROM {tier_records} WHERE tier <> 'None' AND bar_date = (SELECT max(bar_date) FROM tier_log)
