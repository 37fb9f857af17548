SELECT export_id, regexp_replace(file_name, '\.csv$', '') AS ticker, count(bar_date) AS bar_lines,
       count(line_no) - count(bar_date) AS bad_lines, min(bar_date) AS first_date, max(bar_date) AS last_date,
       CASE WHEN bar_lines = 0 THEN 'failed' WHEN bad_lines > 0 THEN 'partial' ELSE 'ok' END AS load_status
FROM vendor_exports LEFT JOIN {vendor_bars} USING (export_id)
GROUP BY export_id, file_name
