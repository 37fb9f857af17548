"""Queries that stream all available files of a table through a job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from barframe.plans.dimensions.queries import CUSTOMER_VERSIONING
from barframe.plans.inputs import load_stored_bars, table, read_table_stream
from barframe.schemas import CUSTOMER_VERSIONS_SCHEMA
from barframe.scratch import create_scratch_dir
from barframe.streaming.alerts import UpgradeAlerts
from barframe.streaming.dimensions import DimensionStream
from barframe.streaming.monitor import FetchMonitor
from barframe.streaming.tiers import TierStream
from barframe.streaming.vendor import VendorStream


def stream_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the price delta stream and return each bar's tier."""
    job = TierStream(spark, create_scratch_dir(spark)).start_from(
        load_stored_bars(spark, data_dir)
    )
    return job.catch_up(read_table_stream(spark, data_dir, "price_delta"))


def stream_vendor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor export stream and return each file's load record."""
    return VendorStream(spark, create_scratch_dir(spark)).catch_up(
        read_table_stream(spark, data_dir, "vendor_exports")
    )


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for the delta feed by basket and day."""
    job = FetchMonitor(
        spark, create_scratch_dir(spark), table(spark, data_dir, "basket_members")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "price_delta"))


def stream_tier_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the tier log stream and return the upgrade alerts that remain valid."""
    return UpgradeAlerts(spark, create_scratch_dir(spark)).catch_up(
        read_table_stream(spark, data_dir, "tier_log")
    )


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw customer versions into the SCD Type 2 dimension and return the result."""
    job = DimensionStream(
        spark, create_scratch_dir(spark), CUSTOMER_VERSIONS_SCHEMA, CUSTOMER_VERSIONING
    )
    job.start_from(table(spark, data_dir, "customer_dim"))
    return job.catch_up(read_table_stream(spark, data_dir, "customer_versions"))
