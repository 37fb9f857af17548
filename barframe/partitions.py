"""Repartitioning helpers that scale the partition count with input size to keep per-task memory bounded.

Spark sizes shuffle partitions by compressed bytes and caps their number at ``spark.sql.shuffle.partitions``. Bars
take many times their compressed size in a hash table or in the sorts between indicator windows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barframe.functions.text import named
from barframe.sources.filesystem import get_conf_bytes

# Number of shuffle tasks per scan partition (spark.sql.files.maxPartitionBytes of input).
_TASKS_PER_SCAN = 16
# Spark reports at least this many bytes for a source of unknown size.
_UNKNOWN_SIZE = 2**62


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count from source statistics without reading data, ignoring sources of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    total_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return math.ceil(
        total_bytes
        * _TASKS_PER_SCAN
        / get_conf_bytes(df.sparkSession, "spark.sql.files.maxPartitionBytes")
    )


def needs_multiple_partitions(df: DataFrame) -> bool:
    """Return whether the estimated partition count is greater than one."""
    return estimate_partition_count(df) > 1


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys``, replacing the shuffle of a downstream operation on the same keys.

    ``num_partitions`` defaults to ``estimate_partition_count(df)``. If it is at most one, ``df`` is returned
    unchanged; otherwise at least one partition per core is used.
    """
    num_partitions = (
        estimate_partition_count(df) if num_partitions is None else num_partitions
    )
    return (
        df.repartition(
            _at_least_default_parallelism(df, num_partitions), *map(named, keys)
        )
        if num_partitions > 1
        else df
    )


def repartition_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames using a partition count estimated from their combined source size.

    Repartitioning only one side is not enough: Spark would reshuffle it to match the other side's partitioning.
    """
    num_partitions = estimate_partition_count(
        left_df.join(right_df, list(join_keys), how)
    )
    return repartition_by_keys(left_df, join_keys, num_partitions).join(
        repartition_by_keys(right_df, join_keys, num_partitions), list(join_keys), how
    )


def repartition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``repartition_by_keys``, but range-partitioned. ``df`` is read twice, first to sample the range bounds."""
    partition_args = (
        [_at_least_default_parallelism(df, estimate_partition_count(df))]
        if needs_multiple_partitions(df)
        else []
    )
    return df.repartitionByRange(*partition_args, *map(named, keys))


def _at_least_default_parallelism(df: DataFrame, num_partitions: int) -> int:
    return max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
