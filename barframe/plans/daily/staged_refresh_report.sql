-- bars: followed_upserted_bars
SELECT * FROM {shortlist_pick_metrics}
