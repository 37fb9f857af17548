SELECT basket_id, bar_date, count(*) AS tickers,
       count(*) FILTER (tier = 'Diamond Pick') AS diamond_count,
       count(*) FILTER (tier = 'Golden Pick') AS golden_count,
       count(*) FILTER (tier = 'Silver Pick') AS silver_count,
       100 * count(*) FILTER (tier <> 'None') / count(*) AS pick_pct
FROM (SELECT DISTINCT * FROM basket_members) JOIN {momentum_tiers} USING (ticker)
GROUP BY ALL
