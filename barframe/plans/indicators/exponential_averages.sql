WITH RECURSIVE walk AS (
    SELECT DISTINCT ticker, span, 2 / (span + 1) AS weight, 0::BIGINT AS n, NULL::DATE AS bar_date,
           NULL::DOUBLE AS average, 1::DOUBLE AS fade
    FROM (SELECT ticker, unnest([20, 50, 200]) AS span FROM {numbered_bars})
    UNION ALL
    SELECT b.ticker, span, weight, b.n, b.bar_date,
           coalesce((fade * average + weight * close_price) / (fade + weight), average, close_price),
           if(close_price IS NULL, fade, 1) * (1 - weight)
    FROM walk AS w JOIN {numbered_bars} AS b ON b.ticker = w.ticker AND b.n = w.n + 1
)
SELECT ticker, bar_date, max(average) FILTER (span = 20) AS ema20, max(average) FILTER (span = 50) AS ema50,
       max(average) FILTER (span = 200) AS ema200
FROM walk
WHERE n > 0
GROUP BY ALL
