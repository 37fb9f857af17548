"""Filesystem operations missing from the PySpark API, for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches anything."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, because one Py4J call per entry is slow for large listings.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def has_hidden_names(
    spark: SparkSession, path: str, markers: Sequence[str] = ()
) -> bool:
    """Return whether any matching file, or any entry in a matching directory, starts with ``_`` or ``.``.

    ``path`` may be a glob. ``_SUCCESS``, checksum files and any additional ``markers`` are ignored.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return False
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    globs = "[_.]*", "{" + ",".join(("_SUCCESS", "[_.]*.crc", *markers)) + "}"
    filters = map(_get_java_class(spark, "org.apache.hadoop.fs.GlobFilter"), globs)
    hidden_count, ignored_count = (
        len(fs.listStatus(paths, glob_filter)) for glob_filter in filters
    )
    return hidden_count > ignored_count


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file, including empty ones, in a ``value`` column. The list stays in the JVM."""
    spark = df.sparkSession
    uris = _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def normalize_uri(uri: Column) -> Column:
    """Normalize a file URI from a Spark scan to the format returned by ``qualify_path``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"\A([^:]+):///", "$1:/"
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this literal path, without glob expansion."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size from the session config, such as ``128m``, in bytes."""
    return _get_java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(name))


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier.

    These directories are the only thing the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/barframe-{uuid.uuid4().hex}"
        self._store, self._own_folder = _resolve_hadoop_path(spark, self.path)
        self._store.mkdirs(self._own_folder)
        self._store.deleteOnExit(self._own_folder)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._store.delete(self._own_folder, True)
        self._store.cancelDeleteOnExit(self._own_folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
