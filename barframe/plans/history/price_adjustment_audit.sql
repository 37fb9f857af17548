WITH stored AS (
    SELECT * FROM {finite_history}
    QUALIFY row_number() OVER (PARTITION BY basket_id, ticker, bar_date ORDER BY row_id) = 1
), pairs AS (
    SELECT basket_id, ticker, bar_date, reloaded.close_price / stored.close_price AS ratio
    FROM stored JOIN {full_history_reload} AS reloaded USING (ticker, bar_date)
    WHERE stored.close_price > 0 AND reloaded.close_price > 0
), starts AS (
    SELECT basket_id, ticker, bar_date, bar_date AS first_date
    FROM pairs
    WINDOW series AS (PARTITION BY basket_id, ticker ORDER BY bar_date)
    QUALIFY (abs(ratio - lag(ratio) OVER series) > 0.0001 * lag(ratio) OVER series) IS NOT FALSE
)
SELECT basket_id, ticker, first_date, max(bar_date) AS last_date, count(*) AS paired_bars, avg(ratio) AS factor,
       CASE WHEN abs(factor - 1) <= 0.0001 THEN 'agrees' WHEN paired_bars = 1 THEN 'single_bar'
            ELSE 'rescaled' END AS verdict
FROM pairs ASOF JOIN starts USING (basket_id, ticker, bar_date)
GROUP BY basket_id, ticker, first_date
