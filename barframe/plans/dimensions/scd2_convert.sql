SELECT * EXCLUDE (load_date, versions, age), load_date AS start_date,
       lag(load_date) OVER (PARTITION BY customer_id, region_id ORDER BY age) - 1 AS end_date, age = 1 AS is_current
FROM {ranked_versions}
UNION ALL BY NAME
SELECT *
FROM customer_dim AS d
WHERE NOT EXISTS (SELECT 1 FROM customer_versions AS v
                  WHERE v.customer_id = d.customer_id AND v.region_id IS NOT DISTINCT FROM d.region_id)
