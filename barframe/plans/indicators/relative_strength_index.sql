SELECT ticker, bar_date, CASE WHEN changes >= 14 THEN 100 * gain / nullif(gain + loss, 0) END AS rsi
FROM {smoothed_bars}
