-- The exponential averages, worked out one bar at a time. A "fade" is the weight that an average has
-- left when its next input comes.
WITH RECURSIVE walk AS (
    SELECT DISTINCT ticker, 0::BIGINT AS n, NULL::DATE AS bar_date,
           NULL::DOUBLE AS ema12, NULL::DOUBLE AS ema26, NULL::DOUBLE AS macd_signal,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss, 0 AS changes,
           1::DOUBLE AS fade12, 1::DOUBLE AS fade26, 1::DOUBLE AS fade14
    FROM {numbered_bars}
    UNION ALL
    SELECT b.ticker, b.n, b.bar_date,
           coalesce(w.ema12 + (b.close_price - w.ema12) * (2 / 13) / (w.fade12 + 2 / 13),
                    w.ema12, b.close_price) AS fast,
           coalesce(w.ema26 + (b.close_price - w.ema26) * (2 / 27) / (w.fade26 + 2 / 27),
                    w.ema26, b.close_price) AS slow,
           coalesce(w.macd_signal + (fast - slow - w.macd_signal) * 0.2, fast - slow),
           coalesce(w.gain + (b.up - w.gain) * (1 / 14) / (w.fade14 + 1 / 14), w.gain, b.up),
           coalesce(w.loss + (b.down - w.loss) * (1 / 14) / (w.fade14 + 1 / 14), w.loss, b.down),
           w.changes + (b.change IS NOT NULL)::INTEGER,
           if(b.close_price IS NULL, w.fade12, 1) * (11 / 13),
           if(b.close_price IS NULL, w.fade26, 1) * (25 / 27),
           if(b.change IS NULL, w.fade14, 1) * (13 / 14)
    FROM walk AS w
    JOIN (SELECT *, if(change < 0, 0, change) AS up, if(change > 0, 0, -change) AS down FROM {numbered_bars}) AS b
      ON b.ticker = w.ticker AND b.n = w.n + 1
)
SELECT * FROM walk WHERE n > 0
