-- bars: followed_daily_bars
SELECT * FROM tier_log ANTI JOIN {latest_snapshot} USING (ticker, bar_date)
UNION ALL
SELECT NULL, ticker, bar_date, tier FROM {latest_snapshot}
