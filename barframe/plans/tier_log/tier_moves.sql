SELECT ticker, bar_date, lag(bar_date) OVER series AS previous_date, lag(tier) OVER series AS from_tier,
       tier AS to_tier
FROM {tier_records}
WINDOW series AS (PARTITION BY ticker ORDER BY bar_date)
