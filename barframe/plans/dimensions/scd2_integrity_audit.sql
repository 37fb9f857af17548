WITH numbered AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS last_date, row_number() OVER () AS n
    FROM {scd2_convert_as_written}
), checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM numbered AS b
        WHERE b.customer_id = a.customer_id AND b.region_id IS NOT DISTINCT FROM a.region_id AND b.n <> a.n
          AND a.start_date <= least(a.last_date, b.last_date) AND b.start_date <= least(a.last_date, b.last_date)
    ) AS shares_a_day
    FROM numbered AS a
)
SELECT customer_id, region_id, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (end_date IS NULL) AS open_rows, count(*) FILTER (start_date IS NULL) AS undated_rows,
       count(*) FILTER (end_date < start_date) AS inverted_rows, bool_or(shares_a_day) AS has_overlap
FROM checked
GROUP BY ALL
HAVING current_rows <> 1 OR undated_rows > 0 OR has_overlap
