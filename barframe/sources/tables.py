"""Tables that batch jobs overwrite atomically. Readers see either the old or the new version, never a mix."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barframe.functions.text import named, quoted
from barframe.partitions import needs_multiple_partitions
from barframe.sources import filesystem
from barframe.sources.commits import CommitLog, retry_on_conflict

_VERSION = "version"
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_COMPRESSION = {"csv": _GZIP, "json": _GZIP, "parquet": {"compression": "zstd"}}


def get_compression_options(rows: DataFrame, file_format: str) -> dict[str, str]:
    """Return compression options for writing a large table. Small tables get none, so text stays uncompressed."""
    return _COMPRESSION.get(file_format, {}) if needs_multiple_partitions(rows) else {}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .filter(F.lit(False))
    )


class VersionedTable:
    """A table stored as a directory of Parquet versions, where the latest committed version is current.

    Before the first write, reads return the ``initial`` rows, if provided. Subclasses store versions in other
    formats. Writes use optimistic concurrency: a write fails if another writer has committed since the last read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        initial: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._initial = initial
        self._partition_by = list(partition_by)
        self._commits = CommitLog(spark, path)
        self._version_read: int | None = None
        self._folder_read: str | None = None

    def versions(self) -> list[str]:
        """Return the directories of all committed versions, oldest first."""
        return list(self._commits.folders(_VERSION).values())

    def expired_versions(self, keep: int) -> list[str]:
        """Return existing directories not referenced by the latest ``keep`` versions. They are safe to delete."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        versions = self.versions()
        parts = (
            part
            for version in versions[-keep:]
            for part in self._parts_of(version) or ()
        )
        in_use = {f"{self.path}/{part.partition('/')[0]}" for part in parts}
        return [
            folder
            for folder in versions[:-keep]
            if folder not in in_use and filesystem.exists(self.spark, folder)
        ]

    def read(self) -> DataFrame:
        """Read the current version. A table that has a declared schema but has never been written is empty."""
        self._pin_version()
        return self._read_version()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the stored result."""
        return self._load(self._commit(rows), self.schema or rows.schema)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the current rows and commit the result, retrying on write conflicts."""
        return retry_on_conflict(lambda: self.replace(transform(self.read())))

    def _pin_version(self) -> str | None:
        """Pin the latest version as the base for the next write and return its directory, if any."""
        self._version_read, self._folder_read = max(
            self._commits.folders(_VERSION).items(), default=(0, None)
        )
        return self._folder_read

    def _read_version(self) -> DataFrame:
        if self._folder_read:
            return self._load(self._folder_read, self.schema)
        if self._initial is not None:
            return self._initial
        if self.schema is None:
            raise FileNotFoundError(f"there is no table in {self.path}")
        return create_empty_df(self.spark, self.schema)

    def _commit(self, rows: DataFrame, **save_options: object) -> str:
        if self._version_read is None:
            self._pin_version()
        with self._commits.writing(_VERSION, self._version_read + 1) as folder:
            self._save(rows, folder, **save_options)
        self._version_read, self._folder_read = self._version_read + 1, folder
        return folder

    def _parts_of(self, version: str) -> list[str] | None:
        """Return the directories under ``path`` that make up a version, or None if it is self-contained."""
        manifest = self._index_of(version)
        return (
            filesystem.read_text(self.spark, manifest).split()
            if filesystem.path_exists(self.spark, manifest)
            else None
        )

    def _record_parts(self, version: str, parts: Sequence[str]) -> None:
        filesystem.write_text(self.spark, self._index_of(version), "\n".join(parts))

    def _index_of(self, version: str) -> str:
        return f"{self.path}/_parts/{version.rpartition('/')[2]}"

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.options(**get_compression_options(rows, "parquet")).parquet(
            folder, partitionBy=self._partition_by or None
        )

    def _load(self, folder: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(folder)


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``columns`` into ``count`` buckets, each ordered by ``sorted_by``."""

    count: int
    columns: Sequence[str]
    sorted_by: Sequence[str] = ()


class CatalogTable(VersionedTable):
    """An unpartitioned Parquet catalog table, overwritten by setting its location to a new version in ``path``.

    ``bucketing`` applies only when the table is created. An existing table keeps its layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        bucketing: BucketSpec | None = None,
    ):
        super().__init__(spark, filesystem.qualify_path(spark, path))
        self.name = name
        self.bucketing = bucketing

    def read(self) -> DataFrame:
        """Read the table from the catalog."""
        self._pin_version()
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a version and switch the table to it, creating the table or adding columns as needed."""
        column_ddl = {
            name: f"{quoted(name)} {data_type}" for name, data_type in rows.dtypes
        }
        if not self.spark.catalog.tableExists(self.name):
            definition = f"({', '.join(column_ddl.values())}) USING parquet {self._bucket_clause()} LOCATION :location"
            self._run("CREATE", definition, location=self._commit(rows))
            return self.read()

        self.bucketing = self._checked_layout(rows)
        location = self._commit(rows)
        existing_columns = self.read().columns
        if new_columns := [
            ddl for name, ddl in column_ddl.items() if name not in existing_columns
        ]:
            self._run("ALTER", f"ADD COLUMNS ({', '.join(new_columns)})")
        self._run("ALTER", "SET LOCATION :location", location=location)
        self.spark.catalog.refreshTable(self.name)
        return self.read()

    def _run(self, command: str, clause: str, **params: str) -> None:
        self.spark.sql(
            f"{command} TABLE IDENTIFIER(:name) {clause}",
            args={"name": self.name, **params},
        )

    def _bucket_clause(self) -> str:
        if not self.bucketing:
            return ""
        num_buckets, *column_lists = self.bucketing
        columns, sort_columns = (
            ", ".join(map(quoted, names)) for names in column_lists
        )
        return f"CLUSTERED BY ({columns}) {sort_columns and f'SORTED BY ({sort_columns})'} INTO {num_buckets:d} BUCKETS"

    def _save(self, rows: DataFrame, folder: str) -> None:
        if not self.bucketing:
            super()._save(rows, folder)
            return
        num_buckets, columns, sort_columns = self.bucketing
        writer = rows.repartition(num_buckets, *map(named, columns)).write.bucketBy(
            num_buckets, *columns
        )
        # Bucketed writes require saveAsTable. The temporary table is external, so dropping it keeps the files.
        temp_table = f"barframe_draft_{uuid.uuid4().hex}"
        (writer.sortBy(*sort_columns) if sort_columns else writer).saveAsTable(
            temp_table, "parquet", path=folder
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _checked_layout(self, rows: DataFrame) -> BucketSpec | None:
        """Validate that the existing table is compatible with ``rows`` and return its bucket spec, if any."""
        description = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": self.name}
        )
        metadata = json.loads(description.first()[0])
        if (
            metadata.get("partition_columns")
            or metadata.get("provider", "").lower() != "parquet"
        ):
            raise ValueError(f"{self.name} is not a plain, unpartitioned Parquet table")
        types = dict(self.spark.table(self.name).dtypes)
        if mismatched_columns := [
            name
            for name, data_type in rows.dtypes
            if types.get(name, data_type) != data_type
        ]:
            raise ValueError(
                f"{self.name} has other types for {', '.join(mismatched_columns)}"
            )
        if "num_buckets" not in metadata:
            return None
        return BucketSpec(
            int(metadata["num_buckets"]),
            metadata["bucket_columns"],
            metadata.get("sort_columns", ()),
        )


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the stored result."""
    return VersionedTable(rows.sparkSession, path).replace(rows)
