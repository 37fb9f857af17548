SELECT * EXCLUDE (load_date, versions, age), load_date AS start_date, NULL::DATE AS end_date, true AS is_current
FROM {ranked_versions}
WHERE versions = 1
