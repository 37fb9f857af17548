WITH stacked AS (
    SELECT pick_date, unnest(['Diamond Pick', 'Golden Pick', 'Silver Pick']) AS tier,
           unnest([diamond_return_pct, golden_return_pct, silver_return_pct]) AS return_pct
    FROM {daily_tier_returns}
)
SELECT *, product(1 + return_pct / 100) OVER (PARTITION BY tier ORDER BY pick_date) AS growth FROM stacked
