SELECT * EXCLUDE (basket_id, copies),
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS INTEGER) AS "position"
FROM {merged_bars}
QUALIFY "position" <= 2
