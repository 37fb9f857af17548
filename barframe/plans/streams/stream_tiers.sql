-- bars: history_upsert
SELECT ticker, bar_date, score, tier FROM {momentum_tiers}
