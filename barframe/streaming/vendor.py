"""Streaming ingestion of vendor files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barframe.schemas import BARS_SCHEMA, DATE, INT, LONG, TEXT, UTC_TIME, build_schema
from barframe.scratch import workspace
from barframe.sources import vendor
from barframe.sources.commits import CommitLog
from barframe.sources.incremental import IncrementalTable
from barframe.sources.inventory import list_files
from barframe.streaming.base import StreamJob

_FILES = "files"
_FETCHED_BARS_SCHEMA = StructType(
    [*build_schema(fetched_at=UTC_TIME, export_id=LONG, line_no=INT), *BARS_SCHEMA]
)
_BAD_LINES_SCHEMA = build_schema(export_id=LONG, file_name=TEXT, line_no=INT, line=TEXT)
_LOAD_AUDIT_SCHEMA = build_schema(
    export_id=LONG,
    ticker=TEXT,
    bar_lines=LONG,
    bad_lines=LONG,
    first_date=DATE,
    last_date=DATE,
    load_status=TEXT,
)


class VendorStream(StreamJob):
    """Stores each file's bars, bad lines and load audit record exactly once, even if the file is redelivered.

    Spark's file source emits no rows for empty or hidden files. If the stream reads a directory, pass it as
    ``inbox`` so that every trigger picks up those files from a directory listing.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox: str | None = None):
        super().__init__(spark, folder)
        self._inbox = inbox
        self.bars = IncrementalTable(
            spark, f"{folder}/fetched_bars", _FETCHED_BARS_SCHEMA
        )
        self.bad_lines = IncrementalTable(
            spark, f"{folder}/rejected_lines", _BAD_LINES_SCHEMA
        )
        self._loads = IncrementalTable(spark, f"{folder}/loads", _LOAD_AUDIT_SCHEMA)
        self._noted = CommitLog(spark, f"{folder}/hidden_files")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self._inbox:
            # Force a batch on every trigger with a source that always has new offsets but contributes no rows.
            rate_stream = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            empty_stream = rate_stream.filter(F.col("value") < 0).select(
                F.col("value").alias("export_id")
            )
            stream = stream.unionByName(empty_stream, allowMissingColumns=True)
        return super().start(stream, trigger_interval)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._inbox:
            batch = batch.unionByName(
                vendor.read_exports(self._hidden_files(batch_id), vendor.DAILY_SPAN)
            )
        with workspace(self.spark) as materialize:
            files = self._not_loaded(
                materialize(batch.dropDuplicates(["export_id"])), batch_id
            )
            lines = materialize(vendor.parse_lines(files))
            bars, bad_lines = vendor.validate_lines(lines)
            self.bars.upsert(batch_id, bars)
            self.bad_lines.upsert(batch_id, bad_lines)
            self._loads.upsert(batch_id, vendor.build_load_audit(files, lines))

    def result(self) -> DataFrame:
        return self._loads.read()

    def _not_loaded(self, files: DataFrame, batch_id: int) -> DataFrame:
        loaded = self._loads.read(before=batch_id, matching=files.select("export_id"))
        return files.join(loaded, "export_id", "left_anti")

    def _hidden_files(self, batch_id: int) -> DataFrame:
        """List new inbox files that the stream skips. The list is committed first, so a replay reads the same files."""
        if batch_id not in self._noted.folders(_FILES):
            hidden_files = list_files(self.spark, self._inbox, missing_ok=True).filter(
                vendor.is_hidden_from_streams()
            )
            new_files = self._not_loaded(
                hidden_files.select("*", vendor.export_id()), batch_id
            )
            with self._noted.writing(_FILES, batch_id) as folder:
                new_files.write.parquet(folder)
        return self.spark.read.parquet(self._noted.folders(_FILES)[batch_id])
