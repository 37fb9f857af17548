-- bars: full_history_reload
SELECT ticker, m.tier, s.bar_date AS latest_date, s.tier AS latest_tier, m.* EXCLUDE (grouped_by, ticker, tier)
FROM {pick_performance_sets} AS m JOIN {latest_snapshot} AS s USING (ticker)
WHERE grouped_by = 'ticker_tier' AND s.tier <> 'None'
