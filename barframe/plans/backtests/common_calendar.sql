SELECT DISTINCT bar_date AS pick_date FROM {bars} WHERE bar_date >= (SELECT max(start_date) FROM {warmup_start})
