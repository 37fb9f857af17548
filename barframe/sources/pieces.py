"""Running totals over files that are read as parallel splits.

Each row belongs to a split (``piece``) of its ``file_id`` and is ordered by ``serial``. A window partition is
limited to the rows of one split, or to one row per split of a file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SPLIT_KEY_COLUMNS = ["file_id", "piece"]


def within_split_window() -> WindowSpec:
    """Return a window over the rows of each split, in read order."""
    return Window.partitionBy(*SPLIT_KEY_COLUMNS).orderBy("serial")


def across_splits_window() -> WindowSpec:
    """Return a window over each file's splits in order, for a DataFrame with one row per split."""
    return Window.partitionBy("file_id").orderBy("piece")


def with_running_total(
    df: DataFrame,
    output_column: str,
    increment: Column,
    persist: Callable[[DataFrame], DataFrame],
    start: int = 0,
) -> DataFrame:
    """Add the per-file cumulative sum of ``increment`` (numeric or boolean), offset by ``start``."""
    increment = increment.cast("long")
    split_totals = df.groupBy(*SPLIT_KEY_COLUMNS).agg(F.sum(increment).alias("own"))
    offsets = persist(
        split_totals.select(
            *SPLIT_KEY_COLUMNS,
            (F.sum("own").over(across_splits_window()) - F.col("own")).alias("earlier")
        )
    )
    running_total = (
        start + F.col("earlier") + F.sum(increment).over(within_split_window())
    )
    return (
        df.join(offsets, SPLIT_KEY_COLUMNS)
        .withColumn(output_column, running_total)
        .drop("earlier")
    )
