WITH exposure AS (
    SELECT account_id, if(last_close IS NULL, 'Unpriced', s.tier) AS tier, count(*) AS holdings,
           coalesce(sum(qty * last_close), 0) AS market_value
    FROM {holdings_pnl} LEFT JOIN {latest_snapshot} AS s ON ticker = symbol
    GROUP BY ALL
)
SELECT *, 100 * market_value / nullif(sum(market_value) OVER (PARTITION BY account_id), 0) AS value_pct
FROM exposure
