-- bars: full_history_reload
SELECT * FROM {pick_performance_sets}
