SELECT ['ticker_tier', 'ticker', 'tier'][grouping(ticker, tier) + 1] AS grouped_by, ticker, tier,
       count(*) AS total_picks,
       count(*) FILTER (peak_return_pct > 0) AS winning_picks,
       count(*) FILTER (peak_return_pct <= 0) AS losing_picks,
       100 * winning_picks / total_picks AS win_rate_pct,
       100 * losing_picks / total_picks AS loss_rate_pct,
       coalesce(avg(peak_return_pct) FILTER (peak_return_pct > 0), 0) AS avg_win_pct,
       coalesce(avg(peak_return_pct) FILTER (peak_return_pct <= 0), 0) AS avg_loss_pct,
       avg(peak_return_pct) AS avg_return_pct
FROM {asof_picks}
GROUP BY GROUPING SETS ((tier), (ticker), (ticker, tier))
