SELECT * EXCLUDE (load_date, versions, age) FROM {ranked_versions} WHERE age > 1
