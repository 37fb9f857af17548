SELECT * EXCLUDE (load_date, versions, age), load_date AS start_date,
       lag(load_date) OVER (PARTITION BY customer_id, region_id ORDER BY age) - 1 AS end_date, false AS is_current
FROM {ranked_versions}
WHERE age > 1
