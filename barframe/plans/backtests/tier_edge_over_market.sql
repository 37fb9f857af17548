WITH compared AS (
    SELECT tier, pick_year, bar_date, peak_return_pct, if(peak_return_pct > 0, 100, 0) AS won,
           avg(won) OVER market AS market_won, avg(peak_return_pct) OVER market AS market_return,
           avg(peak_return_pct) OVER (PARTITION BY bar_date, tier) AS tier_return
    FROM {tested_bars}
    WHERE peak_return_pct IS NOT NULL
    WINDOW market AS (PARTITION BY bar_date)
)
SELECT tier, pick_year, count(*) AS scored_bars, count(DISTINCT bar_date) AS sessions,
       avg(won) AS win_rate_pct, avg(market_won) AS market_win_rate_pct,
       avg(peak_return_pct) AS avg_return_pct, avg(market_return) AS market_return_pct,
       count(DISTINCT bar_date) FILTER (tier_return - market_return > 1e-9) AS sessions_ahead
FROM compared
GROUP BY ALL
