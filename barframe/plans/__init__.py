"""Predefined queries over a directory of Parquet tables, grouped by domain.

Every function in a ``queries`` module takes ``(spark, data_dir)`` and returns a DataFrame. Queries
that run a full job write to a scratch directory and never modify ``data_dir``. Queries that can be
expressed in SQL have a ``.sql`` file of the same name alongside them as an independent reference.
"""
