WITH lines AS (
    SELECT *, instrument || '.NS' AS symbol,
           try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS snapshot_date
    FROM holding_snapshots
), priced AS (
    SELECT *, qty * (SELECT arg_max(close_price, bar_date) FROM {merged_bars}
                     WHERE ticker = symbol AND bar_date <= snapshot_date) AS line_value
    FROM lines
), files AS (
    SELECT account_id, file_name, snapshot_date, count(*) AS holdings,
           count(*) FILTER (line_value IS NOT NULL AND isfinite(invested)) AS valued_holdings,
           coalesce(sum(invested) FILTER (line_value IS NOT NULL AND isfinite(invested)), 0) AS invested,
           coalesce(sum(line_value) FILTER (isfinite(invested)), 0) AS market_value
    FROM priced
    GROUP BY ALL
)
SELECT *, if(invested > 0, (market_value - invested) / invested * 100, 0) AS pnl_pct FROM files
