WITH picks AS (
    SELECT ticker, bar_date, pick_year, rsi, peak_return_pct > 0 AS won
    FROM {historical_picks}
    WHERE tier = 'Diamond Pick' AND peak_return_pct IS NOT NULL
), trials AS (
    SELECT ticker, pick_year, unnest([55, 60, 65, 70]) AS rsi_min FROM (SELECT DISTINCT ticker, pick_year FROM picks)
), kept AS (
    SELECT t.*, won,
           rsi >= rsi_min - 1e-9 AND year(bar_date + 5) < t.pick_year AS trains,
           rsi >= rsi_min - 1e-9 AND p.pick_year = t.pick_year AS tests
    FROM trials AS t JOIN picks AS p USING (ticker)
), counted AS (
    SELECT ticker, pick_year, rsi_min,
           count(*) FILTER (trains) AS train_picks, count(*) FILTER (trains AND won) AS train_wins,
           count(*) FILTER (tests) AS test_picks, count(*) FILTER (tests AND won) AS test_wins
    FROM kept
    GROUP BY ALL
)
SELECT *
FROM counted
QUALIFY row_number() OVER (
    PARTITION BY ticker, pick_year
    ORDER BY CASE WHEN train_picks >= 10 THEN train_wins / train_picks END DESC NULLS LAST, rsi_min) = 1
