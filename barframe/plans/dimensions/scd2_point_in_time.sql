SELECT as_of_date, customer_id, region_id, full_name, address, phone, start_date, end_date
FROM (SELECT *, unnest([DATE '2022-12-31', DATE '2023-12-31', DATE '2024-12-31']) AS as_of_date FROM {scd2_convert})
WHERE start_date <= as_of_date AND (end_date IS NULL OR end_date >= as_of_date)
