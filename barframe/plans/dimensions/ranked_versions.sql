SELECT *, CAST(load_timestamp AS DATE) AS load_date,
       count(*) OVER (PARTITION BY customer_id, region_id) AS versions,
       row_number() OVER (PARTITION BY customer_id, region_id ORDER BY load_timestamp DESC, load_id DESC) AS age
FROM customer_versions
