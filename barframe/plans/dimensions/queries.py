"""Queries that build SCD Type 2 history for the customer dimension."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs.dimensions import convert_to_scd2
from barframe.operators import dimensions
from barframe.plans.inputs import table
from barframe.scratch import create_scratch_dir
from barframe.sources.tables import VersionedTable

CUSTOMER_VERSIONING = dimensions.VersioningSpec(keys=("customer_id", "region_id"))
_YEAR_ENDS = tuple(dt.date(year, 12, 31) for year in (2022, 2023, 2024))


def scd2_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dimension to SCD Type 2, with contiguous validity ranges and one current row per key."""
    return _convert_customer_dimension(spark, data_dir, like_legacy=False)


def scd2_convert_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after one run of the legacy procedure, reproducing its defects."""
    return _convert_customer_dimension(spark, data_dir, like_legacy=True)


def scd2_point_in_time(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[dt.date] = _YEAR_ENDS
) -> DataFrame:
    """Return the SCD Type 2 dimension as of each given date (by default, the 2022-2024 year ends)."""
    scd2_df = dimensions.convert_to_type2(
        _load_customer_versions(spark, data_dir),
        _dimension(spark, data_dir),
        CUSTOMER_VERSIONING,
    )
    return dimensions.get_rows_as_of(scd2_df, as_of_dates).drop(
        "load_id", "load_timestamp", "is_current"
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that the legacy procedure leaves with overlapping ranges, missing dates or multiple current rows."""
    legacy_df = dimensions.convert_like_legacy(
        _load_customer_versions(spark, data_dir),
        _dimension(spark, data_dir),
        CUSTOMER_VERSIONING,
    )
    return dimensions.find_invalid_keys(legacy_df, CUSTOMER_VERSIONING.keys)


def scd_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version superseded by a later one."""
    return dimensions.get_superseded_versions(
        _load_customer_versions(spark, data_dir), CUSTOMER_VERSIONING
    )


def scd_mark_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after the legacy procedure updates the reloaded keys."""
    return dimensions.build_legacy_current_rows(
        _load_customer_versions(spark, data_dir),
        _dimension(spark, data_dir),
        CUSTOMER_VERSIONING,
    )


def scd_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired rows that the legacy procedure inserts for superseded versions."""
    return dimensions.build_legacy_history_rows(
        _load_customer_versions(spark, data_dir), CUSTOMER_VERSIONING
    )


def scd_single_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows that the legacy procedure inserts for keys with a single version."""
    return dimensions.build_single_version_rows(
        _load_customer_versions(spark, data_dir), CUSTOMER_VERSIONING
    )


def _load_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_versions")


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_dim")


def _convert_customer_dimension(
    spark: SparkSession, data_dir: str, like_legacy: bool
) -> DataFrame:
    target = VersionedTable(
        spark, create_scratch_dir(spark), initial=_dimension(spark, data_dir)
    )
    return convert_to_scd2(
        _load_customer_versions(spark, data_dir),
        target,
        CUSTOMER_VERSIONING.keys,
        tie_break=CUSTOMER_VERSIONING.tie_break,
        like_legacy=like_legacy,
    )
