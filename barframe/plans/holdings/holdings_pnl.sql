WITH closes AS (
    SELECT ticker, max(bar_date) AS close_date, arg_max(close_price, bar_date) AS last_close
    FROM {merged_bars}
    WHERE close_price IS NOT NULL
    GROUP BY ALL
)
SELECT holding_id, account_id, instrument || '.NS' AS symbol, qty, avg_cost, invested, close_date, last_close,
       CASE WHEN last_close IS NULL THEN NULL
            WHEN invested > 0 THEN (last_close * qty - invested) / invested * 100
            ELSE 0 END AS pnl_pct
FROM {latest_holdings} LEFT JOIN closes ON ticker = instrument || '.NS'
