"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet`` and read with an explicit schema."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe import schemas
from barframe.operators.history import deduplicate_bars

TABLE_SCHEMAS = {
    "price_history": schemas.PRICE_HISTORY_SCHEMA,
    "price_delta": schemas.PRICE_DELTA_SCHEMA,
    "vendor_exports": schemas.VENDOR_EXPORTS_SCHEMA,
    "basket_members": schemas.BASKET_MEMBERS_SCHEMA,
    "tier_log": schemas.TIER_LOG_SCHEMA,
    "indicator_log": schemas.JSON_RECORDS_SCHEMA,
    "backtest_log": schemas.BACKTEST_LOG_SCHEMA,
    "holding_snapshots": schemas.HOLDING_SNAPSHOTS_SCHEMA,
    "customer_versions": schemas.CUSTOMER_VERSIONS_SCHEMA,
    "customer_dim": schemas.CUSTOMER_DIM_SCHEMA,
    "ledger_table": schemas.LEDGER_TABLE_SCHEMA,
    "ledger_files": schemas.LEDGER_FILES_SCHEMA,
}

# Default run date for queries that run a date-dependent job.
DEFAULT_RUN_DATE = dt.date(2025, 6, 27)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` as a file stream. The path is a glob so single-file tables work too."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def load_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price history of all baskets, deduplicated by ticker and date."""
    return deduplicate_bars(table(spark, data_dir, "price_history")).select(
        schemas.BARS_SCHEMA.names
    )
