"""Maintain an SCD Type 2 dimension from a stream of raw versions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barframe.functions.numbers import holds
from barframe.functions.text import named
from barframe.operators.dimensions import (
    VALIDITY_COLUMNS,
    VersioningSpec,
    with_validity,
)
from barframe.operators.keyed import balanced_join, first_per_key, last_per_key
from barframe.schemas import BOOLEAN, DATE, build_schema
from barframe.scratch import workspace
from barframe.sources.incremental import IncrementalTable
from barframe.sources.tables import create_empty_df
from barframe.streaming.base import StreamJob


class DimensionStream(StreamJob):
    """Merges each version into its key's history, no matter how late it arrives.

    The dimension has the columns of ``version_schema`` plus the validity columns. Each batch recomputes validity
    only around its own versions and writes only changed rows, even for keys with very long histories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version_schema: StructType,
        versioning: VersioningSpec,
    ):
        super().__init__(spark, folder)
        self._versioning = versioning
        self._schema = StructType(
            [
                *version_schema,
                *build_schema(start_date=DATE, end_date=DATE, is_current=BOOLEAN),
            ]
        )
        self._dimension = IncrementalTable(
            spark,
            f"{folder}/dimension",
            self._schema,
            versioning.identity,
            located_by=versioning.keys,
            dated_by="start_date",
        )

    def start_from(self, dimension: DataFrame) -> "DimensionStream":
        """Seed the dimension with these rows before the first batch, unless it already exists."""
        empty_df = create_empty_df(self.spark, self._schema)
        self._dimension.start_from(
            empty_df.unionByName(dimension, allowMissingColumns=True)
        )
        return self

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as persist:
            neighbours = persist(self._neighbours(batch, batch_id, persist))
            # Rows with a null tie-breaker are placeholders, replaced by the first real version of their key.
            existing = neighbours.filter(
                named(self._versioning.tie_break).isNotNull()
            ).drop(*VALIDITY_COLUMNS)
            versions = existing.unionByName(
                batch.withColumn("_follows", F.lit(False))
            ).distinct()
            recomputed = persist(with_validity(versions, self._versioning))
            old_df, new_df = (
                df.filter(~F.col("_follows")).drop("_follows")
                for df in (neighbours, recomputed)
            )
            self._dimension.revise(batch_id, old_df, new_df)

    def result(self) -> DataFrame:
        return self._dimension.read()

    def _neighbours(
        self, batch: DataFrame, batch_id: int, persist: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return each key's rows whose end date may change, plus the next version (``_follows``) as an upper bound.

        The scan skips versions that ended before the batch's earliest date. End dates only ever move earlier, so any
        stale row exposed by this filter sorts before the key's true predecessor and is dropped.
        """
        keys = self._versioning.keys
        load_date = self._versioning.load_date
        date_ranges = batch.groupBy(*map(named, keys)).agg(
            F.min(load_date).alias("_from"), F.max(load_date).alias("_to")
        )
        is_version = named(self._versioning.tie_break).isNotNull()
        end = F.col("end_date")
        cutoff = F.lit(batch.agg(F.date_sub(F.min(load_date), 1)).first()[0])
        existing = self._dimension.read(
            batch_id,
            batch.select(*map(named, keys)),
            ~is_version | end.isNull() | (end >= cutoff),
        )
        flags = {
            "_precedes": holds(is_version & (F.col("start_date") < F.col("_from"))),
            "_follows": holds(is_version & (F.col("start_date") > F.col("_to"))),
        }
        flagged = persist(
            balanced_join(existing, date_ranges, keys, "inner")
            .withColumns(flags)
            .drop("_from", "_to")
        )
        sort_key = F.struct(
            named(self._versioning.loaded_at), named(self._versioning.tie_break)
        )
        return (
            flagged.filter("NOT (_precedes OR _follows)")
            .unionByName(last_per_key(flagged.filter("_precedes"), keys, sort_key))
            .unionByName(first_per_key(flagged.filter("_follows"), keys, sort_key))
            .drop("_precedes")
        )
