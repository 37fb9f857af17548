WITH sessions AS (
    SELECT bar_date, row_number() OVER (ORDER BY bar_date DESC) AS age FROM (SELECT DISTINCT bar_date FROM {merged_bars})
), followed AS (
    SELECT ticker, coalesce(min(bar_date), '-infinity') AS since
    FROM (SELECT DISTINCT ticker FROM basket_members) LEFT JOIN {merged_bars} USING (ticker) GROUP BY ticker
), missed AS (
    SELECT *, age - row_number() OVER (PARTITION BY ticker ORDER BY age) AS run
    FROM (SELECT * FROM followed JOIN sessions ON bar_date >= since)
    ANTI JOIN (SELECT * FROM {merged_bars} WHERE close_price IS NOT NULL) USING (ticker, bar_date)
)
SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS missed_sessions,
       min(age) = 1 AS is_open, if(max(age) <= 5, '5d', '3y') AS fetch_span
FROM missed
GROUP BY ticker, run
