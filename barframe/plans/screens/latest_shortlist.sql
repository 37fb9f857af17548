SELECT ticker, bar_date, close_price, score, tier, conditions,
       coalesce(replace(signal_name, 'signal_', 'Signal '), 'None of the new signals triggered') AS signal_text
FROM {latest_snapshot} LEFT JOIN {compound_signals} USING (ticker, bar_date)
WHERE tier <> 'None'
