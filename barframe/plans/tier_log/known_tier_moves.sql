SELECT ticker, bar_date, lag(tier) OVER (PARTITION BY ticker ORDER BY bar_date) AS from_tier, tier AS to_tier
FROM {tier_records}
WHERE tier IN ('None', 'Silver Pick', 'Golden Pick', 'Diamond Pick')
