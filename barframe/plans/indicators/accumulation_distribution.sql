WITH weighted AS (
    SELECT *, coalesce(((close_price - low_price) - (high_price - close_price))
                       / nullif(high_price - low_price, 0), 0) * volume AS flow
    FROM {numbered_bars}
)
SELECT ticker, bar_date,
       CASE WHEN volume IS NOT NULL THEN sum(flow) OVER (PARTITION BY ticker ORDER BY n) END AS ad_line
FROM weighted
