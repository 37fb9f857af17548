WITH flows AS (
    SELECT *, typical - lag(typical) OVER (PARTITION BY ticker ORDER BY n) AS move,
           CASE WHEN move > 1e-9 THEN typical * volume ELSE 0 END AS inflow,
           CASE WHEN move < -1e-9 THEN typical * volume ELSE 0 END AS outflow
    FROM {numbered_bars}
), sums AS (
    SELECT ticker, bar_date, sum(inflow) OVER last14 AS money_in, sum(outflow) OVER last14 AS money_out,
           count(inflow + outflow) OVER last14 AS known
    FROM flows
    WINDOW last14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
)
SELECT ticker, bar_date,
       CASE WHEN known = 14 AND money_out <> 0 THEN 100 * money_in / nullif(money_in + money_out, 0) END AS mfi
FROM sums
