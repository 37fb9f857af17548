SELECT b.ticker, b.bar_date, b.close_price, max(later.high_price) AS peak_high,
       first(later.bar_date ORDER BY later.high_price DESC, later.bar_date) AS peak_date,
       (peak_high - b.close_price) / nullif(b.close_price, 0) * 100 AS peak_return_pct
FROM (SELECT *, bar_date + unnest([1, 2, 3, 4, 5]) AS held_on FROM {bars}) AS b
LEFT JOIN (SELECT * FROM {bars} WHERE high_price IS NOT NULL) AS later
       ON later.ticker = b.ticker AND later.bar_date = b.held_on
GROUP BY b.ticker, b.bar_date, b.close_price
