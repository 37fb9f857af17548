"""CLI commands for the streaming jobs. Each resumes from the checkpoint in its output directory."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barframe import schemas
from barframe.cli.batch import load_input_bars
from barframe.cli.options import FIRST_HISTORY, KEYS, LOADED_AT, OUTPUT, Command, option
from barframe.operators.dimensions import VersioningSpec
from barframe.sources import locations, vendor
from barframe.streaming.alerts import UpgradeAlerts
from barframe.streaming.base import StreamJob
from barframe.streaming.dimensions import DimensionStream
from barframe.streaming.history import HistoryStream
from barframe.streaming.monitor import FetchMonitor
from barframe.streaming.tiers import TierStream
from barframe.streaming.vendor import VendorStream


def stream_history(spark: SparkSession, args: Namespace) -> None:
    """Update the price history as delta files arrive."""
    job = HistoryStream(spark, args.output).start_from(load_input_bars(spark, args))
    _run(job, _read_parquet_stream(spark, args, schemas.PRICE_DELTA_SCHEMA), args)


def stream_tiers(spark: SparkSession, args: Namespace) -> None:
    """Update the price history and each bar's tier as delta files arrive."""
    job = TierStream(spark, args.output).start_from(load_input_bars(spark, args))
    _run(job, _read_parquet_stream(spark, args, schemas.PRICE_DELTA_SCHEMA), args)


def stream_vendor(spark: SparkSession, args: Namespace) -> None:
    """Ingest bars from vendor CSV files as they arrive and record each download's status."""
    exports_df = vendor.read_export_stream(
        _reader(spark, args), args.source, vendor.DAILY_SPAN
    )
    _run(VendorStream(spark, args.output, inbox=args.source), exports_df, args)


def stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Track malformed rows and tickers with no data per basket and day as delta files arrive."""
    job = FetchMonitor(
        spark,
        args.output,
        spark.read.schema(schemas.BASKET_MEMBERS_SCHEMA).parquet(args.members),
    )
    _run(job, _read_parquet_stream(spark, args, schemas.PRICE_DELTA_SCHEMA), args)


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of tier upgrades as tier log files arrive."""
    _run(
        UpgradeAlerts(spark, args.output),
        _read_parquet_stream(spark, args, schemas.TIER_LOG_SCHEMA),
        args,
    )


def stream_scd2(spark: SparkSession, args: Namespace) -> None:
    """Maintain an SCD Type 2 dimension as files of raw record versions arrive."""
    schema = StructType.fromDDL(args.schema)
    job = DimensionStream(
        spark,
        args.output,
        schema,
        VersioningSpec(tuple(args.keys), args.loaded_at, args.tie_break),
    )
    if args.dimension:
        job.start_from(locations.load_table(spark, args.dimension))
    _run(job, _read_parquet_stream(spark, args, schema), args)


def _reader(spark: SparkSession, args: Namespace) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", args.files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return _reader(spark, args).schema(schema).parquet(args.source)


def _run(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    job.start(stream_df, args.every).awaitTermination()


_STREAM = (
    option("--source", "folder in which files arrive; Parquet except for vendor files"),
    option(
        "--every",
        "interval such as '1 minute'; without it the job stops once it has caught up",
        default=None,
    ),
    option(
        "--files-per-batch",
        "a longer backlog is worked off in several batches",
        type=int,
        default=10_000,
    ),
    OUTPUT,
)

COMMANDS = (
    Command(stream_history, FIRST_HISTORY, *_STREAM),
    Command(stream_tiers, FIRST_HISTORY, *_STREAM),
    Command(stream_vendor, *_STREAM),
    Command(
        stream_monitor, option("--members", "Parquet table of basket members"), *_STREAM
    ),
    Command(stream_alerts, *_STREAM),
    Command(
        stream_scd2,
        option(
            "--schema",
            "columns of a version, such as 'id long, name string, load_timestamp timestamp_ntz'",
        ),
        option("--dimension", "catalog or Parquet table to start from", default=None),
        KEYS,
        LOADED_AT,
        option(
            "--tie-break", "column that tells a key's versions apart", default="load_id"
        ),
        *_STREAM,
    ),
)
