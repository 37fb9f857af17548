WITH known AS (
    SELECT ticker, pick_date, max(bar_date) AS bar_date
    FROM {common_calendar} JOIN {bars} ON bar_date <= pick_date
    GROUP BY ALL
    HAVING count(*) >= 2
), picks AS (
    SELECT ticker, pick_date, bar_date, tier, score, close_price, pick_date + unnest([1, 2, 3, 4, 5]) AS held_on
    FROM known JOIN {momentum_tiers_with_cci} USING (ticker, bar_date) JOIN {bars} USING (ticker, bar_date)
    WHERE tier <> 'None'
)
SELECT p.ticker, pick_date, p.bar_date, tier, score, p.close_price, max(later.high_price) AS peak_high,
       first(later.bar_date ORDER BY later.high_price DESC, later.bar_date) AS peak_date,
       (peak_high - p.close_price) / nullif(p.close_price, 0) * 100 AS peak_return_pct
FROM picks AS p
LEFT JOIN (SELECT * FROM {bars} WHERE high_price IS NOT NULL) AS later
       ON later.ticker = p.ticker AND later.bar_date = p.held_on
GROUP BY p.ticker, pick_date, p.bar_date, tier, score, p.close_price
