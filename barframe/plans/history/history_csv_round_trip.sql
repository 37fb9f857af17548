SELECT * EXCLUDE (row_id, basket_id) FROM {finite_history}
