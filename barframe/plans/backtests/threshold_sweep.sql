WITH grid AS (
    SELECT *, unnest([-30, -22, -15]) AS williams_min
    FROM (SELECT * EXCLUDE (tier), unnest([50, 55, 60, 65]) AS rsi_min FROM {tested_bars})
), picks AS (
    SELECT *, ['None', 'Silver Pick', 'Golden Pick', 'Diamond Pick'][1 + macd_flag::INTEGER
        + ((rsi >= rsi_min - 1e-9 AND rsi > rsi_prev + 1e-9) IS TRUE)::INTEGER
        + ((williams_r >= williams_min - 1e-9 AND williams_r > williams_r_prev + 1e-9) IS TRUE)::INTEGER] AS tier
    FROM grid
)
SELECT rsi_min, williams_min, tier,
       count(*) AS total_picks,
       count(*) FILTER (peak_return_pct > 0) AS winning_picks,
       count(*) FILTER (peak_return_pct <= 0) AS losing_picks,
       100 * winning_picks / total_picks AS win_rate_pct,
       100 * losing_picks / total_picks AS loss_rate_pct,
       coalesce(avg(peak_return_pct) FILTER (peak_return_pct > 0), 0) AS avg_win_pct,
       coalesce(avg(peak_return_pct) FILTER (peak_return_pct <= 0), 0) AS avg_loss_pct,
       avg(peak_return_pct) AS avg_return_pct
FROM picks
WHERE tier <> 'None'
GROUP BY rsi_min, williams_min, tier
