SELECT signal_name, ticker, count(*) AS total_triggers, count(*) FILTER (winning_trigger) AS winning_triggers,
       100 * winning_triggers / total_triggers AS winning_pct
FROM {signal_triggers}
GROUP BY signal_name, ticker
UNION ALL
SELECT signal_name, ticker, 0, 0, 0
FROM (SELECT ticker, unnest(['signal_1', 'signal_2', 'signal_3']) AS signal_name FROM {warmup_start})
WHERE signal_name NOT IN (SELECT signal_name FROM {signal_triggers})
