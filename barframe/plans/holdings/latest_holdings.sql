SELECT * REPLACE (CASE WHEN isfinite(avg_cost) THEN avg_cost END AS avg_cost,
                  CASE WHEN isfinite(invested) THEN invested END AS invested)
FROM holding_snapshots
QUALIFY file_name = max(file_name) OVER (PARTITION BY account_id)
