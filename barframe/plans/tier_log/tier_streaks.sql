WITH numbered AS (
    SELECT *, count_if(from_tier IS DISTINCT FROM to_tier) OVER (PARTITION BY ticker ORDER BY bar_date) AS streak
    FROM {tier_moves}
)
SELECT ticker, min(bar_date) AS start_date, max(bar_date) AS end_date, to_tier AS tier, count(*) AS record_count,
       lead(to_tier) OVER (PARTITION BY ticker ORDER BY streak) AS next_tier
FROM numbered
GROUP BY ticker, streak, to_tier
