SELECT pick_date,
       coalesce(avg(peak_return_pct) FILTER (tier = 'Diamond Pick'), 0) AS diamond_return_pct,
       coalesce(avg(peak_return_pct) FILTER (tier = 'Golden Pick'), 0) AS golden_return_pct,
       coalesce(avg(peak_return_pct) FILTER (tier = 'Silver Pick'), 0) AS silver_return_pct
FROM {asof_picks}
GROUP BY ALL
