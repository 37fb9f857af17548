SELECT ticker, bar_date, arg_max(tier, record_id) AS tier FROM tier_log WHERE bar_date IS NOT NULL GROUP BY ALL
