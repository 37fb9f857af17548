SELECT b.*, CAST(year(bar_date) AS INTEGER) AS pick_year, peak_high, peak_date, peak_return_pct
FROM {tiered_bars} AS b
JOIN {forward_peak_return} USING (ticker, bar_date)
JOIN {warmup_start} USING (ticker)
WHERE bar_date > start_date
