-- bars: per_file_bars
SELECT ticker, count(*) FILTER (o.tier = n.tier) AS same_days, count(*) FILTER (o.tier <> n.tier) AS changed_days,
       count(*) FILTER (n.tier IS NULL) AS dropped_days, count(*) FILTER (o.tier IS NULL) AS added_days,
       min(bar_date) FILTER (o.tier <> n.tier) AS first_changed_date
FROM {tier_records} AS o FULL JOIN {backfill_tiers} AS n USING (ticker, bar_date)
GROUP BY ALL
