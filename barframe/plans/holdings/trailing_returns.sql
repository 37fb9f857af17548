WITH closes AS (
    SELECT ticker, max(bar_date) AS last_date, list(close_price ORDER BY bar_date DESC) AS c
    FROM {merged_bars}
    WHERE close_price IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 365
)
SELECT ticker, last_date, c[1] AS today_close, c[2] AS yesterday_close, c[7] AS close_7, c[30] AS close_30,
       c[90] AS close_90, c[180] AS close_180, c[365] AS close_365,
       (c[1] - c[2]) / nullif(c[2], 0) * 100 AS change_1_pct,
       (c[1] - c[7]) / nullif(c[7], 0) * 100 AS change_7_pct,
       (c[1] - c[30]) / nullif(c[30], 0) * 100 AS change_30_pct,
       (c[1] - c[90]) / nullif(c[90], 0) * 100 AS change_90_pct,
       (c[1] - c[180]) / nullif(c[180], 0) * 100 AS change_180_pct,
       (c[1] - c[365]) / nullif(c[365], 0) * 100 AS change_365_pct
FROM closes
