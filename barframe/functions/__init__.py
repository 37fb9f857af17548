"""Column expressions shared by the operators: numbers, dates, text and time-series windows."""
