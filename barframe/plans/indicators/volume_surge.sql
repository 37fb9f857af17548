SELECT ticker, bar_date, volume,
       CASE WHEN count(volume) OVER last20 = 20 THEN avg(volume) OVER last20 END AS volume_mean20,
       count(volume) OVER last20 = 20 AND 40 * volume::HUGEINT > 3 * sum(volume) OVER last20 AS is_surge
FROM {numbered_bars}
WINDOW last20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
