SELECT 'dimension' AS origin, * FROM {scd_mark_current}
UNION ALL
SELECT 'history', * EXCLUDE (load_id) FROM {scd_history_rows}
UNION ALL
SELECT 'single', * EXCLUDE (load_id) FROM {scd_single_versions}
