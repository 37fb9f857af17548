SELECT * FROM {scd2_convert}
