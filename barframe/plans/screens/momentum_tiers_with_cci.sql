SELECT ticker, bar_date, b.score + cci_flag::INTEGER AS score,
       CASE b.score + cci_flag::INTEGER
           WHEN 0 THEN 'None' WHEN 1 THEN 'Silver Pick' WHEN 2 THEN 'Golden Pick' ELSE 'Diamond Pick'
       END AS tier,
       b.tier AS standard_tier
FROM {tiered_bars} AS b
