"""List and read files on filesystems that Hadoop supports but PyArrow does not, such as ``viewfs``.

This uses Spark's ``binaryFile`` source and inherits its limitations: the driver JVM holds the listing, each file (up
to 2 GB) is read whole by one task, and hidden files cannot be read, so they raise an error instead of being skipped.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.sources import filesystem

FETCHED_COLUMN = "_fetched"


def list_tree(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path``, ``file_name``, ``size_bytes`` and ``modified_millis`` of files at a path or glob.

    Spark scans skip empty files, so their modification time is unknown and defaults to the Unix epoch.
    """
    glob = level_glob = (
        _escape_glob(path) if filesystem.path_exists(spark, path) else path
    )
    while filesystem.exists(spark, level_glob):
        if filesystem.has_hidden_names(spark, level_glob):
            raise ValueError(
                f"{path} holds names that start with _ or . and needs a store that PyArrow can open"
            )
        level_glob += "/*"
    scan = _scan_binary_files(spark, glob)
    file_paths = filesystem.get_input_files(scan).select(
        filesystem.normalize_uri(F.col("value")).alias("path")
    )
    return file_paths.join(scan, "path", "left").select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.coalesce("length", F.lit(0)).alias("size_bytes"),
        F.coalesce(F.unix_millis("modificationTime"), F.lit(0)).alias(
            "modified_millis"
        ),
    )


def with_fetched(folder: str, max_bytes: int, files: DataFrame) -> DataFrame:
    """Add the binary content of listed files under ``folder``, or null if a file is missing or over ``max_bytes``."""
    scan = _scan_binary_files(files.sparkSession, _escape_glob(folder)).filter(
        F.col("length") <= max_bytes
    )
    joined = files.join(
        scan.select("path", F.col("content").alias(FETCHED_COLUMN)), "path", "left"
    )
    return joined.select(
        *files.columns,
        F.when(F.col("size_bytes") == 0, b"")
        .otherwise(F.col(FETCHED_COLUMN))
        .alias(FETCHED_COLUMN),
    )


def _scan_binary_files(spark: SparkSession, glob: str) -> DataFrame:
    return spark.read.load(glob, "binaryFile", recursiveFileLookup=True)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
