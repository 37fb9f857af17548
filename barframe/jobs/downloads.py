"""Reconcile a directory tree of downloaded files against the ticker universe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.jobs.rejects import quarantine_rejects
from barframe.operators.keyed import balanced_join
from barframe.scratch import workspace
from barframe.sources import vendor
from barframe.sources.inventory import list_files
from barframe.sources.scans import read_files
from barframe.sources.tables import publish_table

_FILE_KEY_COLUMNS = ("folder", "file_name")
_FILE_STATS_COLUMNS = ("size_bytes", "bar_lines", "last_date")


def write_download_inventory(root: str, universe: DataFrame, output: str) -> DataFrame:
    """Write and return an inventory of all files under ``root`` and all universe tickers that have no file.

    Each file row has ``folder``, ``file_name``, ``size_bytes``, ``bar_lines`` (dated line count) and ``last_date``.
    ``ticker`` is set when the file name matches a universe ticker exactly. ``file_status`` is ``stray`` if none
    matches, ``failed`` if there are no dated lines, and ``usable`` otherwise. Tickers with no file are ``missing``.
    Writes ``download_inventory`` and ``unreadable_files`` (per-file read errors) under ``output``.
    """
    with workspace(universe.sparkSession) as checkpoint:
        files = read_files(list_files(universe.sparkSession, root))
        files_with_dates = files.withColumn(
            "dates", vendor.extract_bar_dates(F.col("content").cast("string"))
        )
        bar_lines = F.coalesce(F.array_size("dates"), F.lit(0)).cast("long")
        stats_columns = {"bar_lines": bar_lines, "last_date": F.array_max("dates")}
        file_stats = checkpoint(
            files_with_dates.withColumns(stats_columns).select(
                *_FILE_KEY_COLUMNS, *_FILE_STATS_COLUMNS, "read_error"
            )
        )
        quarantine_rejects(
            file_stats.select(*_FILE_KEY_COLUMNS, "read_error").dropna(
                subset="read_error"
            ),
            f"{output}/unreadable_files",
        )

        expected_files = universe.select(
            "ticker", F.concat("ticker", F.lit(".csv")).alias("file_name")
        ).distinct()
        status = (
            F.when(F.col("ticker").isNull(), "stray")
            .when(F.col("bar_lines") == 0, "failed")
            .otherwise("usable")
        )
        existing_files = balanced_join(
            file_stats, expected_files, ["file_name"], "left"
        ).withColumn("file_status", status)
        missing_files = expected_files.join(
            file_stats.select("file_name").distinct(), "file_name", "left_anti"
        )
        missing_tickers = missing_files.select(
            "ticker", F.lit("missing").alias("file_status")
        )
        inventory = existing_files.unionByName(
            missing_tickers, allowMissingColumns=True
        )
        return publish_table(
            inventory.select(
                *_FILE_KEY_COLUMNS, "ticker", *_FILE_STATS_COLUMNS, "file_status"
            ),
            f"{output}/download_inventory",
        )
