"""Read hidden files (names starting with ``_`` or ``.``), which Spark's built-in readers silently skip.

Readers that use Spark for all other files, on any Hadoop-compatible filesystem, add these from the file inventory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.sources import filesystem
from barframe.sources.delimited import FileFormat, read_listed_records
from barframe.sources.inventory import list_files

# Spark does not hide underscore-prefixed names containing "=", since they could be partition directories.
_HIDDEN_NAME_PATTERN = r"\A(?:\.|_[^=]*\z)"


def read_hidden_records(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    markers: Sequence[str] = (),
) -> DataFrame | None:
    """Read the non-empty lines of hidden files that match a path or glob, or are directly in a matching directory.

    Each row has the file's path as ``file_id``, an increasing ``record_no`` and the ``record``. With ``multi_line``,
    a line break inside double quotes does not end a record. An unreadable file fails the scan. Returns None without
    running a job if nothing is hidden except ``_SUCCESS``, checksum files and the caller's empty ``markers``.
    """
    if not filesystem.has_hidden_names(spark, path, markers):
        return None
    # Skip subdirectories, which may contain leftovers from an interrupted write.
    max_depth = filesystem.qualify_path(spark, path).rstrip("/").count("/") + 1
    is_top_level = F.regexp_count("path", F.lit("/")) <= max_depth
    files = list_files(spark, path).filter(
        is_top_level & F.col("file_name").rlike(_HIDDEN_NAME_PATTERN)
    )
    file_format = FileFormat(header=False, escape='"', multi_line=multi_line)
    records = read_listed_records(
        files.withColumn("file_id", F.col("path")), file_format
    )
    read_error = F.raise_error(F.concat_ws(": ", "file_id", "record"))
    record = (
        F.when(F.col("record_no") >= 0, F.col("record"))
        .otherwise(read_error)
        .alias("record")
    )
    return records.select("file_id", F.col("record_no").cast("long"), record)
