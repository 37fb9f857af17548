-- bars: followed_daily_bars
SELECT * FROM {latest_shortlist}
