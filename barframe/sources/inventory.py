"""List the files under a path as a DataFrame that jobs can group, join and filter before reading any data.

Spark's built-in listing hides names that start with ``_`` or ``.``, its scans skip empty files, and all paths pass
through the driver. Here the executors list one directory level at a time and materialize the results.
"""

import re
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import chain, islice, repeat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barframe.schemas import BOOLEAN, LONG, TEXT, build_schema
from barframe.scratch import materialize
from barframe.sources import filesystem, hadoop_only
from barframe.sources.tables import create_empty_df

# Marker and checksum files written alongside the data. No other files are excluded.
_MARKER_FILE_PATTERN = r"\A_SUCCESS\z|\.crc\z"

_ENTRIES_SCHEMA = build_schema(
    path=TEXT, file_name=TEXT, size_bytes=LONG, modified_millis=LONG, is_folder=BOOLEAN
)
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 2_000

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Glob tokens mapped to their regex equivalents.
_GLOB_TO_REGEX = {"*": ".*", "?": ".", "{": "(?:", "}": ")"}


def list_files(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Recursively list files at a path or glob, including hidden and empty ones but not ``_SUCCESS`` or ``*.crc``.

    Each row has the file's full ``path``, ``folder``, ``file_name``, ``size_bytes`` and ``modified_at``. ``folder``
    is relative to the given directory, or to the literal prefix of a glob, and is empty for top-level files.
    Filesystems that PyArrow cannot open fall back to ``hadoop_only`` and are subject to its limitations.
    """
    root, patterns = _split_glob(spark, path)
    if is_reachable(root):
        entries = _walk(spark, root, patterns)
    elif (
        filesystem.exists(spark, path)
        if patterns
        else filesystem.path_exists(spark, root)
    ):
        entries = hadoop_only.list_tree(spark, path).withColumn(
            "is_folder", F.lit(False)
        )
    else:
        entries = create_empty_df(spark, _ENTRIES_SCHEMA)
    if not missing_ok and (
        entries.isEmpty() if patterns else not filesystem.path_exists(spark, root)
    ):
        raise FileNotFoundError(f"Path does not exist: {path}")
    relative_path = F.expr(f"substring(path, {len(root) + 2})")
    return entries.where(
        ~F.col("is_folder") & ~F.col("file_name").rlike(_MARKER_FILE_PATTERN)
    ).select(
        "path",
        F.left(
            relative_path, F.length(relative_path) - F.length("file_name") - 1
        ).alias("folder"),
        "file_name",
        "size_bytes",
        F.timestamp_millis("modified_millis").alias("modified_at"),
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and a path within it. Executors use this to access files."""
    scheme, host, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups(default="")
    arrow_fs, base_path = _store(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")
    return arrow_fs, base_path.rstrip("/") + uri_path


def is_reachable(path: str) -> bool:
    """Return whether PyArrow supports and can connect to the filesystem of a qualified path."""
    try:
        resolve_filesystem(path)
    except (pa.ArrowException, OSError):
        return False
    return True


@cache
def _store(root_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root_uri)


def _walk(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    """List matching entries and their descendants breadth-first, applying one pattern per level under ``root``."""
    dirs = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    dir_count = 1
    levels = []
    for pattern in chain(patterns, repeat("")):
        if dir_count > 1:
            num_partitions = max(
                min(dir_count, spark.sparkContext.defaultParallelism),
                dir_count // _FOLDERS_PER_TASK,
            )
            dirs = dirs.repartition(num_partitions)
        entries = dirs.mapInArrow(partial(_list_level, not levels), _ENTRIES_SCHEMA)
        observation = Observation()
        matching = entries.where(F.col("file_name").rlike(pattern))
        levels.append(
            materialize(
                matching.observe(observation, F.count_if("is_folder").alias("folders"))
            )
        )
        dirs = levels[-1].where("is_folder").select("path")
        dir_count = observation.get["folders"]
        if not dir_count:
            break
    return reduce(
        DataFrame.union, levels[max(len(patterns) - 1, 0) :], levels[0].limit(0)
    )


def _split_glob(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Split a glob into its qualified literal prefix and one regex per remaining path segment."""
    segments = filesystem.qualify_path(spark, path).rstrip("/").split("/")
    wildcard_indices = [
        index
        for index, segment in enumerate(segments)
        if re.search(r"[*?\[{]", segment)
    ]
    prefix_length = (
        wildcard_indices[0]
        if wildcard_indices and not filesystem.path_exists(spark, path)
        else len(segments)
    )
    return "/".join(segments[:prefix_length]), list(
        map(_translate_glob, segments[prefix_length:])
    )


def _translate_glob(glob: str) -> str:
    def translate_token(token: re.Match) -> str:
        if token["set"]:
            return token[0].replace("[!", "[^")
        return (
            "|"
            if token["choice"]
            else _GLOB_TO_REGEX.get(token[0], re.escape(token[0][-1]))
        )

    pattern = re.sub(
        r"(?P<set>\[[^]]+])|(?P<choice>,(?=[^{]*}))|\\?.", translate_token, glob
    )
    return rf"(?s)\A{pattern}\z"


def _list_level(
    is_root: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in _list_entries(path, is_root)
    )
    while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*rows))), schema=to_arrow_schema(_ENTRIES_SCHEMA)
        )


def _list_entries(path: str, is_root: bool) -> list[tuple]:
    """List the entries in a directory. The root path may also be a single file or not exist."""
    arrow_fs, fs_path = resolve_filesystem(path)
    if is_root and (root_info := arrow_fs.get_file_info(fs_path)).is_file:
        info_by_path = {path: root_info}
    else:
        child_infos = arrow_fs.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        info_by_path = {f"{path}/{info.base_name}": info for info in child_infos}
    return [
        (
            full_path,
            info.base_name,
            info.size or 0,
            (info.mtime_ns or 0) // 1_000_000,
            info.type == fs.FileType.Directory,
        )
        for full_path, info in info_by_path.items()
    ]
