SELECT * EXCLUDE (basket_id, copies)
FROM {merged_bars}
WHERE ticker IN (SELECT ticker FROM basket_members) AND bar_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'
