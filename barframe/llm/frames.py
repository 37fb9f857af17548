"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.operators.keyed import balanced_join
from barframe.scratch import materialize

# Maximum row count that ``join_lookup`` broadcasts, assuming a few numeric columns per row.
BROADCAST_ROWS = 1_000_000

# ``monotonically_increasing_id`` stores the row number within a partition in its low bits.
_ROW_BITS = 33


def coalesce_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same names.

    The struct is expanded by a generator, so it is evaluated once per row even if a later filter uses it.
    """
    inlined = F.inline(F.array(fields))
    field_names = {name.lower() for name in rows.select(inlined).columns}
    return rows.select(
        *(named(name) for name in rows.columns if name.lower() not in field_names),
        inlined,
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join to a narrow, cheap-to-count ``lookup``, broadcasting it when small to avoid shuffling ``rows``.

    Above ``BROADCAST_ROWS``, both sides are shuffled and the hot keys of ``rows`` are salted.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return balanced_join(rows, lookup.dropna(subset=key), [key], how)


def with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique id to each row and materialize the result so that ids are stable across task retries."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def with_row_numbers(
    rows: DataFrame, name: str, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by ``order_by`` and restarting for each ``within`` group.

    Each task numbers its own range partition and only the partition sizes are combined, so groups should be few but
    may be of any size. ``rows`` is read twice and should be materialized; ``order_by`` must have no ties.
    """
    row_id_col, partition_col, offset_col = (
        unique_column_name(rows, base_name) for base_name in ("serial", "part", "shift")
    )
    sorted_rows = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    rows_with_ids = with_row_ids(sorted_rows, row_id_col).withColumn(
        partition_col, F.shiftright(row_id_col, _ROW_BITS)
    )
    range_stats = F.struct(F.count("*").alias("n"), F.min(row_id_col).alias("low"))
    ranges = rows_with_ids.groupBy(*within, partition_col).agg(
        range_stats.alias(offset_col)
    )
    row_count = F.col(offset_col)["n"]
    min_row_id = F.col(offset_col)["low"]
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy(*within).orderBy(partition_col))
        - row_count
    )
    # Safe to broadcast: there is at most one range per partition plus one per group.
    offsets = F.broadcast(ranges.withColumn(offset_col, preceding_count - min_row_id))
    joined = rows_with_ids.join(offsets, [*within, partition_col]).select(
        *map(named, rows.columns), row_id_col, offset_col
    )
    return joined.withColumn(name, F.col(row_id_col) + F.col(offset_col)).drop(
        row_id_col, offset_col
    )


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)
