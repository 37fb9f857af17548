SELECT d.* REPLACE (if(age = 2, load_date, start_date) AS start_date, if(age = 2, NULL, end_date) AS end_date,
                    if(age = 2, true, is_current) AS is_current)
FROM customer_dim AS d
LEFT JOIN {ranked_versions} AS v ON v.customer_id = d.customer_id AND v.region_id = d.region_id AND age = 2
