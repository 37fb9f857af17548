SELECT m.signal_name, m.ticker, s.tier AS latest_tier, c.ticker IS NOT NULL AS fires_now,
       total_triggers, winning_triggers, winning_pct
FROM {signal_performance} AS m
JOIN {latest_snapshot} AS s ON s.ticker = m.ticker AND s.tier <> 'None'
LEFT JOIN {compound_signals} AS c
       ON c.ticker = s.ticker AND c.bar_date = s.bar_date AND c.signal_name = m.signal_name
