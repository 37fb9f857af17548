SELECT ticker, run_date, tier, pick_year, total_picks,
       CASE WHEN isfinite(win_rate_pct) THEN win_rate_pct END AS win_rate_pct,
       CASE WHEN isfinite(avg_win_pct) THEN avg_win_pct END AS avg_win_pct
FROM backtest_log
WHERE metric_type = 'Original Picks'
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY run_date DESC, pick_year DESC NULLS LAST, tier NULLS LAST, record_id DESC) = 1
