"""Slowly changing dimensions (SCD): convert a log of loaded versions to rows with validity dates.

Business keys can be arbitrarily skewed, so no window here runs over a key's raw rows. Validity has
daily granularity, so only a key's last version of each day needs the next load date. An aggregation
selects those versions, which limits each window partition to one row per day.

Key and payload columns may have any name, but a conflict with a generated column raises an error.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions.numbers import holds
from barframe.functions.text import named, require_no_column_conflicts
from barframe.operators.keyed import balanced_join, null_safe_join, top_n_per_key

VALIDITY_COLUMNS = ("start_date", "end_date", "is_current")

_OPEN_END_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class VersioningSpec:
    """The business key of a dimension and the columns that order each key's versions.

    The combination of ``loaded_at`` and ``tie_break`` must be unique within a key.
    """

    keys: tuple[str, ...]
    loaded_at: str = "load_timestamp"
    tie_break: str = "load_id"

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a version. Joins on them cannot be skewed."""
        return (*self.keys, self.loaded_at, self.tie_break)

    @property
    def load_date(self) -> Column:
        """The date on which a version was loaded."""
        return named(self.loaded_at).cast("date")


def with_validity(versions: DataFrame, versioning: VersioningSpec) -> DataFrame:
    """Add validity columns, with each version valid from its load date to the day before the next load.

    Only the latest version is open-ended and current. A version superseded on its load date has an
    ``end_date`` before its ``start_date``.
    """
    require_no_column_conflicts(versions.columns, VALIDITY_COLUMNS)
    keys = [named(key) for key in versioning.keys]
    latest_version = F.max(
        F.struct(named(versioning.loaded_at), named(versioning.tie_break))
    ).alias("_last")
    next_load_date = F.lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    latest_per_day = (
        versions.groupBy(*keys, versioning.load_date.alias("_day"))
        .agg(latest_version)
        .select(*keys, "_last.*", F.struct(next_load_date.alias("day")).alias("_next"))
    )
    superseded_date = F.when(F.col("_next").isNull(), versioning.load_date).otherwise(
        F.col("_next.day")
    )
    validity = {
        "start_date": versioning.load_date,
        "end_date": F.date_sub(superseded_date, 1),
        "is_current": superseded_date.isNull(),
    }
    return (
        null_safe_join(versions, latest_per_day, versioning.identity, "left")
        .withColumns(validity)
        .drop("_next")
    )


def convert_to_type2(
    versions: DataFrame, dimension: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Build one SCD Type 2 row per version, keeping the existing dimension rows for keys with no versions.

    The conversion is idempotent for the same versions.
    """
    loaded_keys = versions.select(*map(named, versioning.keys)).distinct()
    unchanged = balanced_join(dimension, loaded_keys, versioning.keys, "left_anti")
    return with_validity(versions, versioning).unionByName(
        unchanged, allowMissingColumns=True
    )


def get_rows_as_of(dimension: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Return the SCD Type 2 rows that were valid on each date, adding that date as ``as_of_date``."""
    require_no_column_conflicts(dimension.columns, ["as_of_date"])
    as_of = F.col("as_of_date")
    is_valid = (F.col("start_date") <= as_of) & (F.coalesce("end_date", as_of) >= as_of)
    return dimension.select(
        F.explode(F.lit(list(dates))).alias("as_of_date"), "*"
    ).filter(is_valid)


def find_invalid_keys(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys without exactly one current row, or with null start dates or overlapping validity ranges.

    Rows are first aggregated by start date. Two rows overlap if they start on the same day, or if
    one starts on or before the maximum end date of the rows that started earlier.
    """
    key_columns = [named(key) for key in keys]
    start = F.col("start_date")
    end = F.col("end_date")
    end_epoch_day = F.coalesce(F.unix_date(end), F.lit(_OPEN_END_SENTINEL))
    has_valid_range = F.unix_date(start) <= end_epoch_day
    counts = {
        "row_count": F.count("*"),
        "current_rows": F.count_if("is_current"),
        "open_rows": F.count_if(end.isNull()),
        "undated_rows": F.count_if(start.isNull()),
        "inverted_rows": F.count_if(end < start),
    }
    require_no_column_conflicts(keys, [*counts, "has_overlap"])
    start_date_stats = dimension.groupBy(*key_columns, start).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.count_if(has_valid_range).alias("_covering"),
        F.max(F.when(has_valid_range, end_epoch_day)).alias("_last_day"),
    )
    preceding_window = (
        Window.partitionBy(*key_columns)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_in_prior_range = holds(
        F.max("_last_day").over(preceding_window) >= F.unix_date(start)
    )
    has_overlap = F.col("_covering") + starts_in_prior_range.cast("int") > 1
    key_stats = (
        start_date_stats.withColumn("_overlaps", has_overlap)
        .groupBy(*key_columns)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.bool_or("_overlaps").alias("has_overlap"),
        )
    )
    return key_stats.filter(
        (F.col("current_rows") != 1)
        | (F.col("undated_rows") > 0)
        | F.col("has_overlap")
    )


def get_superseded_versions(
    versions: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Return all versions except the latest for each key."""
    latest = _get_latest_two_versions(versions, versioning).filter(
        F.col("_position") == 1
    )
    return null_safe_join(versions, latest, versioning.identity, "left_anti")


def build_legacy_current_rows(
    versions: DataFrame, dimension: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Return the dimension with rows of reloaded keys marked current, starting at their second-latest load date.

    A key with a null component never matches, as in a standard SQL join.
    """
    keys = [named(key) for key in versioning.keys]
    second_latest = _get_latest_two_versions(versions, versioning).filter(
        F.col("_position") == 2
    )
    for key in keys:
        second_latest = second_latest.filter(key.isNotNull())
    updates = second_latest.select(
        *keys, F.struct(*_open_validity_columns(versioning)).alias("_update")
    )
    is_updated = F.col("_update").isNotNull()
    validity = {
        name: F.when(is_updated, F.col(f"_update.{name}")).otherwise(F.col(name))
        for name in VALIDITY_COLUMNS
    }
    return (
        balanced_join(dimension, updates, versioning.keys, "left")
        .withColumns(validity)
        .drop("_update")
    )


def build_legacy_history_rows(
    versions: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Return superseded versions with validity dates, leaving each key's last superseded version open-ended."""
    ranks = _get_latest_two_versions(versions, versioning).drop("_is_alone")
    ranked = null_safe_join(
        with_validity(versions, versioning), ranks, versioning.identity, "left"
    )
    end_date = F.when(F.col("_position").isNull(), F.col("end_date"))
    return (
        ranked.filter(~F.col("is_current"))
        .withColumn("end_date", end_date)
        .drop("_position")
    )


def build_single_version_rows(
    versions: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Return an open-ended, current row for each key that has exactly one version."""
    single_versions = _get_latest_two_versions(versions, versioning).filter("_is_alone")
    return null_safe_join(
        versions, single_versions, versioning.identity, "left_semi"
    ).select("*", *_open_validity_columns(versioning))


def convert_like_legacy(
    versions: DataFrame,
    dimension: DataFrame,
    versioning: VersioningSpec,
    origin: str = "origin",
) -> DataFrame:
    """Reproduce one run of the legacy stored procedure, for reconciliation with the tables it built.

    Its bugs are preserved: the current row starts too early, the previous version stays open-ended, and
    single versions are inserted even if already present. The ``origin`` column records which step
    produced each row; the dimension may contain it only if it came from an earlier run.
    """
    step_outputs = {
        "dimension": build_legacy_current_rows(versions, dimension, versioning),
        "history": build_legacy_history_rows(versions, versioning),
        "single": build_single_version_rows(versions, versioning),
    }
    require_no_column_conflicts(versions.columns, [origin])
    data_columns = dimension.drop(origin).columns
    if (
        data_columns != dimension.columns
        and not dimension.filter(
            ~named(origin).cast("string").isin(*step_outputs)
        ).isEmpty()
    ):
        require_no_column_conflicts(dimension.columns, [origin])
    updated, history, single_versions = (
        df.withColumn(origin, F.lit(step)) for step, df in step_outputs.items()
    )
    combined = updated.unionByName(
        history.unionByName(single_versions), allowMissingColumns=True
    )
    return combined.select(*map(named, [origin, *data_columns]))


def _get_latest_two_versions(
    versions: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Return the identifying columns of each key's two latest versions, with ``_position`` and ``_is_alone``."""
    latest_first = [
        named(versioning.loaded_at).desc(),
        named(versioning.tie_break).desc(),
    ]
    version_keys = versions.select(*map(named, versioning.identity))
    latest = top_n_per_key(
        version_keys, versioning.keys, latest_first, 2, number_as="_position"
    )
    return latest.withColumn(
        "_is_alone",
        F.count("*").over(Window.partitionBy(*map(named, versioning.keys))) == 1,
    )


def _open_validity_columns(versioning: VersioningSpec) -> list[Column]:
    return [
        versioning.load_date.alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    ]
