"""Load inputs from user-supplied paths and table names.

A path ending in ``.parquet`` is read as a Parquet table with the input's declared schema. Any other path is
read in the input's raw format: CSV histories, a directory of vendor files, or a list of tickers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe import schemas
from barframe.functions.text import strip
from barframe.sources import filesystem
from barframe.sources.bars_csv import read_histories
from barframe.sources.hidden import read_hidden_records
from barframe.sources.jdbc import read_database_table
from barframe.sources.scans import BYTE_ORDER_MARK
from barframe.sources.vendor import read_all_exports


def load_histories(
    spark: SparkSession, paths: Sequence[str], skip_missing: bool = False
) -> DataFrame | None:
    """Load one Parquet history, or CSV histories in order of precedence. Return None if all paths are skipped."""
    if skip_missing:
        paths = [path for path in paths if filesystem.exists(spark, path)]
    if not any(map(is_parquet, paths)):
        return read_histories(spark, paths) if paths else None
    if len(paths) > 1:
        raise ValueError(
            "a Parquet history numbers its own rows and cannot be combined with other histories"
        )
    return spark.read.schema(schemas.PRICE_HISTORY_SCHEMA).parquet(*paths)


def load_exports(spark: SparkSession, path: str, fetch_span: str) -> DataFrame:
    """Load vendor exports from a Parquet table, or from a directory of files that all cover ``fetch_span``."""
    if is_parquet(path):
        return spark.read.schema(schemas.VENDOR_EXPORTS_SCHEMA).parquet(path)
    return read_all_exports(spark, path, fetch_span)


def load_universe(spark: SparkSession, path: str) -> DataFrame:
    """Load basket members from Parquet, or from text files (including hidden ones) with one ticker per line."""
    if is_parquet(path):
        return spark.read.schema(schemas.BASKET_MEMBERS_SCHEMA).parquet(path)
    lines = spark.read.text(path).select("value")
    if (hidden_records := read_hidden_records(spark, path)) is not None:
        lines = lines.union(hidden_records.select("record"))
    ticker = strip(F.regexp_replace("value", BYTE_ORDER_MARK, "")).alias("ticker")
    return lines.select(ticker).filter(F.col("ticker") != "")


def load_table(
    spark: SparkSession, name: str, jdbc_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a table with any schema from Parquet, the catalog or, if ``jdbc_options`` is given, a database.

    Only the columns a job selects are fetched, and JDBC reads are range-partitioned to run in parallel.
    """
    if jdbc_options:
        return read_database_table(spark, name, jdbc_options)
    return spark.read.parquet(name) if is_parquet(name) else spark.table(name)


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")
