"""Per-key row selection and joins that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions.text import named, require_no_column_conflicts
from barframe.partitions import (
    repartition_by_keys,
    repartition_join,
    estimate_partition_count,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest non-null ``order_by`` for each key, plus any ``extra_aggs``.

    This is an aggregation, so each key is reduced map-side before the shuffle.
    """
    return _one_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest non-null ``order_by`` for each key, plus any ``extra_aggs``."""
    return _one_per_key(F.max_by, df, keys, order_by, extra_aggs)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    number_as: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in column ``number_as``.

    Spark applies the limit in each task before the shuffle, which limits the rows shuffled for a hot key.
    """
    require_no_column_conflicts(df.columns, [number_as])
    row_number = F.row_number().over(
        Window.partitionBy(*map(named, keys)).orderBy(*order_by)
    )
    return df.withColumn(number_as, row_number).filter(named(number_as) <= n)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with a bounded number of rows per key.

    Rows are salted by hashing the ``spread_by`` columns modulo the number of shuffle partitions.
    Lookup rows are replicated only for the salt values their key uses, which avoids unnecessary
    replication of unskewed keys. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    ``df`` is evaluated twice, so its keys and ``spread_by`` columns must be deterministic.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(_get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    # Repartition explicitly: if ``df`` is broadcast, the join would leave all salts of a key in one task.
    return salted.join(
        repartition_by_keys(
            salted_lookup, [*keys, "_salt"], estimate_partition_count(lookup)
        ),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def balanced_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a ``null_safe_join``, eagerly counting the rows per key in ``df`` and salting only the hot keys.

    A key is hot if it exceeds half of an average shuffle partition. Its lookup rows are replicated for every
    salt value and its ``df`` rows are salted by partition ID, so even exact duplicates are distributed. Pass
    ``counts`` with a precomputed ``count`` per key to skip the counting scan. Counting and salting are skipped
    if either side is small enough to broadcast. ``how`` accepts the same values as in ``salted_join``.
    """
    if _is_broadcastable(df) or _is_broadcastable(lookup):
        return null_safe_join(df, lookup, keys, how)
    num_salts = _get_shuffle_partitions(df)
    key_hash = F.xxhash64(
        *(named(key).try_cast(df.select(named(key)).schema[0].dataType) for key in keys)
    )
    key_counts = (
        df.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_hashes = _find_heavy_hitters(key_counts.toDF("value", "count"), 2 * num_salts)
    if not hot_hashes:
        return null_safe_join(df, lookup, keys, how)
    salted = df.withColumn(
        "_salt",
        F.when(key_hash.isin(hot_hashes), F.spark_partition_id() % num_salts).otherwise(
            0
        ),
    )
    max_salt = F.when(key_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys occur in ``lookup``, using ``repartition_join`` if the key set is too large to broadcast."""
    distinct_keys = lookup.select(*keys).distinct()
    # Spark would push a semi join below the repartition, causing an extra shuffle.
    return (
        df.join(distinct_keys, list(keys), "left_semi")
        if _is_broadcastable(distinct_keys)
        else repartition_join(df, distinct_keys, keys)
    )


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``df``."""
    aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def replace_rows(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    scope: DataFrame | None = None,
) -> DataFrame:
    """Delete the stored rows whose keys occur in ``scope`` (default: ``updates``), then append ``updates``.

    Columns missing from either side are filled with null. The operation is idempotent as long as
    ``updates`` has no null keys.
    """
    keys_to_delete = (updates if scope is None else scope).select(*keys).distinct()
    return stored.join(keys_to_delete, list(keys), "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def repeat_rows(
    df: DataFrame, count_column: str, batch_size: int = 10_000
) -> DataFrame:
    """Repeat each row the number of times in ``count_column``. Large counts are split into batches across tasks."""
    count = named(count_column)
    batches = df.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(batch_size)))
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + batch_size - 1, count)
    )
    return (
        batches.repartition(_get_shuffle_partitions(df))
        .withColumn("_copy", F.explode(copy_indices))
        .drop("_first", "_copy")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _find_heavy_hitters(value_counts: DataFrame, k: int) -> list[int]:
    """Return the repeated values with more than ``1 / k`` of the total ``count``. Fewer than ``k`` can qualify."""
    top_k = value_counts.orderBy(F.desc("count")).limit(k)
    count_by_value = dict(
        top_k.union(value_counts.agg(F.lit(None), F.sum("count"))).collect()
    )
    total = count_by_value.pop(None)
    return [
        value for value, count in count_by_value.items() if count > max(total / k, 1)
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _one_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Aggregate each column separately so numeric rows use hash aggregation; a struct would force a sort.
    column_aggs = [
        agg_func(named(name), order_by).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*map(named, keys)).agg(*column_aggs, *extra_aggs)
