WITH held AS (
    SELECT *, bar_date + CAST(unnest(generate_series(1, holding_days)) AS INTEGER) AS held_on
    FROM (SELECT *, unnest([1, 3, 5, 10, 20]) AS holding_days FROM {historical_picks})
), outcomes AS (
    SELECT holding_days, tier,
           (max(later.high_price) - p.close_price) / nullif(p.close_price, 0) * 100 AS peak_pct,
           (arg_max(later.close_price, later.bar_date) - p.close_price) / nullif(p.close_price, 0) * 100 AS exit_pct
    FROM held AS p LEFT JOIN {bars} AS later ON later.ticker = p.ticker AND later.bar_date = p.held_on
    GROUP BY p.ticker, p.bar_date, p.close_price, tier, holding_days
)
SELECT holding_days, tier, count(*) AS total_picks,
       count(*) FILTER (peak_pct > 0) AS peak_wins, count(*) FILTER (exit_pct > 0) AS exit_wins,
       avg(peak_pct) AS avg_peak_pct, avg(exit_pct) AS avg_exit_pct
FROM outcomes
GROUP BY ALL
