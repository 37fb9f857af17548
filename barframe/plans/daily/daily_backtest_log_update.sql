-- bars: followed_daily_bars
SELECT * FROM backtest_log WHERE run_date <> DATE '2025-06-27' OR ticker NOT IN (SELECT ticker FROM basket_members)
UNION ALL BY NAME
SELECT DATE '2025-06-27' AS run_date, 'Original Picks' AS metric_type, * FROM {pick_performance_yearly}
UNION ALL BY NAME
SELECT DATE '2025-06-27' AS run_date, 'New Signals' AS metric_type, * FROM {signal_performance}
