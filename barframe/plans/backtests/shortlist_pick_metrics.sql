SELECT m.ticker, m.tier, pick_year, s.tier AS latest_tier, m.* EXCLUDE (ticker, tier, pick_year)
FROM {pick_performance_yearly} AS m JOIN {latest_snapshot} AS s ON s.ticker = m.ticker
WHERE s.tier <> 'None'
