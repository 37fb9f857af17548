"""Stage the history and a delta as catalog tables, bucketing the history so later queries avoid shuffling it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.jobs.history import validate_delta
from barframe.operators.history import DELTA_ORDER, get_latest_values
from barframe.schemas import BAR_KEY_COLUMNS, BARS_SCHEMA
from barframe.sources.tables import BucketSpec, CatalogTable

DEFAULT_PREFIX = "barframe_staged"


class StagedTables(NamedTuple):
    """The staged catalog tables. The history is bucketed by ticker, and ``buckets`` is its bucket count."""

    history: DataFrame
    delta: DataFrame
    buckets: int

    def merged(self) -> DataFrame:
        """Return the same bars as ``upsert_bars``, preserving the ticker partitioning for downstream windows.

        Only the delta is shuffled, after map-side deduplication. An outer join would lose the output
        partitioning, whereas a union of co-partitioned inputs followed by an aggregation preserves it.
        """
        delta_bars = get_latest_values(self.delta, DELTA_ORDER).repartition(
            self.buckets, "ticker"
        )
        stored_bars = self.history.withColumn("is_fetched", F.lit(False))
        # If the catalog table comes first in the union, Spark does not recognise the inputs as co-partitioned.
        return get_latest_values(
            delta_bars.withColumn("is_fetched", F.lit(True)).unionByName(stored_bars),
            ["is_fetched"],
        )


def stage_tables(
    stored_bars: DataFrame,
    delta: DataFrame,
    output: str,
    table_prefix: str = DEFAULT_PREFIX,
    num_buckets: int | None = None,
) -> StagedTables:
    """Save the bars as ``<table_prefix>_history`` and the dated delta rows as ``<table_prefix>_delta``.

    A new history table has ``num_buckets`` buckets (by default, one per shuffle partition), sorted by ticker and
    date. An existing table keeps its layout.
    """
    spark = stored_bars.sparkSession
    bucket_spec = BucketSpec(
        num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        ("ticker",),
        BAR_KEY_COLUMNS,
    )
    history_table = CatalogTable(
        spark, f"{table_prefix}_history", f"{output}/staged_history", bucket_spec
    )
    delta_table = CatalogTable(spark, f"{table_prefix}_delta", f"{output}/staged_delta")
    staged_dfs = history_table.replace(
        stored_bars.select(BARS_SCHEMA.names)
    ), delta_table.replace(validate_delta(delta, output))
    return StagedTables(*staged_dfs, (history_table.bucketing or bucket_spec).count)
