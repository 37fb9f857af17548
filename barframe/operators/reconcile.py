"""Reconcile a table against its source files. Neither side needs a primary key.

Input columns may have any names. Functions that add columns accept a ``prefix`` for them and raise on a name conflict.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barframe.functions.text import named, require_no_column_conflicts, strip
from barframe.operators.keyed import balanced_join, repeat_rows
from barframe.scratch import materialize

TABLE_SIDE = "table"
FILE_SIDE = "file"

# Comparing digests avoids most of the shuffle as long as there are several times more buckets than differences.
DIGEST_BUCKETS = 1 << 16

# Number of fine buckets each bucket is split into when there are too many differences.
FINE_BUCKETS = 1 << 10

# Minimum number of non-empty fine buckets for the probe to count as a representative sample.
_MIN_PROBE_SIZE = 32

_INTERNAL_COLUMNS = (
    "_in_table",
    "_bucket",
    "_word",
    "_bits",
    "_table_count",
    "_file_count",
    "_reported",
)

DifferenceMode = Literal["unique", "distinct", "all"]

# Maps column names to the string values that a traced row must match.
TraceRequest = Mapping[str, str]


def as_trimmed_text(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Normalise columns for comparison by casting them to strings and trimming whitespace."""
    return rows.select(
        *(
            strip(named(name).cast("string")).alias(name)
            for name in columns or rows.columns
        )
    )


def filter_to_mismatched_buckets(
    table_df: DataFrame, file_df: DataFrame, buckets: int = DIGEST_BUCKETS
) -> list[DataFrame]:
    """Filter both sides to the hash buckets whose rows or duplicate counts differ.

    Each table row adds two hashes to its bucket's sums and each file row subtracts them, so the digest is
    independent of row order and partitioning. Only the sums are shuffled. The probability of missing a
    mismatched bucket is at most about one in 2 ** 64. Both sides are scanned twice.

    Bucket 0 serves as a probe and is split into fine buckets on the first scan. If it shows that fine buckets would
    prune an additional half of the rows, a third scan computes fine digests for all rows. The broadcast size is
    bounded regardless of data volume: one id per mismatched bucket, or one bit per fine bucket.
    """
    combined_df = _union_sides(table_df, file_df)
    # Spark's hash functions skip nulls, so follow each value with a null indicator.
    hash_inputs = [
        expr
        for name in table_df.columns
        for expr in (named(name), named(name).isNull())
    ]
    fine_bucket = F.pmod(F.xxhash64(*hash_inputs), F.lit(buckets * FINE_BUCKETS))
    bucket = F.when(fine_bucket % buckets == 0, fine_bucket).otherwise(
        fine_bucket % buckets
    )
    comparison_df = _compare_buckets(combined_df, bucket, hash_inputs)
    observation = Observation()
    mismatched_buckets = materialize(
        comparison_df.observe(observation, _should_subdivide(buckets))
        .filter("differs")
        .select("_bucket")
    )
    if not mismatched_buckets.isEmpty() and observation.get["is_worth_dividing"]:
        candidates_df = _filter_by_buckets(
            combined_df,
            fine_bucket,
            _compare_buckets(combined_df, fine_bucket, hash_inputs).filter("differs"),
        )
    else:
        candidates_df = combined_df.join(
            F.broadcast(mismatched_buckets), bucket == F.col("_bucket"), "left_semi"
        )
    return [
        candidates_df.filter(F.col("_in_table") == in_table).drop("_in_table")
        for in_table in (True, False)
    ]


def table_minus_file(
    table_df: DataFrame, file_df: DataFrame, mode: DifferenceMode = "unique"
) -> DataFrame:
    """Return the table rows that are missing from the file.

    ``unique`` reports only rows that occur exactly once in the table, ``distinct`` reports each missing
    row once regardless of duplicates, and ``all`` reports every occurrence in excess of the file's count.
    """
    counts_df = _count_occurrences(
        *filter_to_mismatched_buckets(table_df, file_df)
    ).withColumn("_reported", _reported_row_count(mode))
    missing_df = (
        repeat_rows(counts_df, "_reported")
        if mode == "all"
        else counts_df.filter(F.col("_reported") > 0)
    )
    return missing_df.select(*map(named, table_df.columns))


def count_differences(
    table_df: DataFrame, file_df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return each distinct row whose count differs between the two sides, with the counts and a ``verdict``."""
    table_count = F.col("_table_count")
    file_count = F.col("_file_count")
    diff_columns = {
        "table_count": table_count,
        "file_count": file_count,
        "table_surplus": _reported_row_count("all"),
        "verdict": F.when(file_count == 0, "table_only")
        .when(table_count == 0, "file_only")
        .otherwise("count_differs"),
    }
    mismatched_df = _count_occurrences(
        *filter_to_mismatched_buckets(table_df, file_df)
    ).filter(table_count != file_count)
    return mismatched_df.select(
        *map(named, table_df.columns),
        *_prefix_columns(table_df, prefix, **diff_columns),
    )


def drill_down(
    table_df: DataFrame, file_df: DataFrame, keys_df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return rows from both sides that match a row of ``keys_df`` on all of its columns, tagged with ``side``."""
    table_rows, file_rows = (
        rows.select(
            *_prefix_columns(table_df, prefix, side=F.lit(side)),
            *map(named, table_df.columns),
        )
        for side, rows in ((TABLE_SIDE, table_df), (FILE_SIDE, file_df))
    )
    return balanced_join(
        table_rows.union(file_rows), keys_df.distinct(), keys_df.columns, "left_semi"
    )


def trace_requests(
    table_df: DataFrame,
    file_df: DataFrame,
    requests: Sequence[TraceRequest],
    mode: DifferenceMode = "unique",
    prefix: str = "",
) -> DataFrame:
    """Return rows from both sides for each request, with a 1-based ``request_no``, ``side`` and ``is_unmatched``.

    A row matches a request if every requested column equals the given string. ``is_unmatched`` flags the rows
    that ``table_minus_file`` reports. Requests are applied as scan filters, so only matching rows are shuffled.
    """
    match_exprs = (
        F.when(
            reduce(
                and_,
                (named(name) == value for name, value in request.items()),
                F.lit(True),
            ),
            request_no,
        )
        for request_no, request in enumerate(requests, 1)
    )
    matched_requests = F.array_compact(F.array(*match_exprs).cast("array<int>"))
    unmatched_count = _reported_row_count(mode)
    row_categories = [
        F.struct(
            F.lit(side).alias("_side"),
            F.lit(is_unmatched).alias("_is_unmatched"),
            row_count.alias("_copies"),
        )
        for side, is_unmatched, row_count in (
            (TABLE_SIDE, True, unmatched_count),
            (TABLE_SIDE, False, F.col("_table_count") - unmatched_count),
            (FILE_SIDE, False, F.col("_file_count")),
        )
    ]
    counts_df = _count_occurrences(
        *(rows.filter(F.size(matched_requests) > 0) for rows in (table_df, file_df))
    )
    return repeat_rows(
        counts_df.select("*", F.inline(F.array(*row_categories))), "_copies"
    ).select(
        *_prefix_columns(
            table_df,
            prefix,
            request_no=F.explode(matched_requests),
            side=F.col("_side"),
        ),
        *map(named, table_df.columns),
        *_prefix_columns(table_df, prefix, is_unmatched=F.col("_is_unmatched")),
    )


def profile_columns(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and non-null count of every column on each side."""
    return reduce(
        DataFrame.union, (_profile_side(side, rows) for side, rows in sides.items())
    )


def _compare_buckets(
    combined_df: DataFrame, bucket: Column, hash_inputs: Sequence[Column]
) -> DataFrame:
    """Return each non-empty ``_bucket`` and whether its digest ``differs`` between the sides."""
    sign = F.when(F.col("_in_table"), 1).otherwise(-1)
    hashes = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2))
    hash_halves = (
        half
        for row_hash in hashes
        for half in (F.shiftright(row_hash, 32), row_hash.bitwiseAND(2**32 - 1))
    )
    digests_match = reduce(
        and_, (F.try_sum(sign * half).eqNullSafe(0) for half in hash_halves)
    )
    return combined_df.groupBy(bucket.alias("_bucket")).agg(
        (~digests_match).alias("differs")
    )


def _should_subdivide(buckets: int) -> Column:
    """Build an aggregate over the bucket comparison that decides whether to use fine buckets.

    It counts buckets rather than rows, because duplicate rows are combined before the shuffle.
    """
    in_probe = F.col("_bucket") % buckets == 0
    differs = F.col("differs").cast("int")
    pruning_gain = F.avg(F.when(~in_probe, differs)) - F.avg(F.when(in_probe, differs))
    return ((F.count_if(in_probe) >= _MIN_PROBE_SIZE) & (pruning_gain > 0.5)).alias(
        "is_worth_dividing"
    )


def _filter_by_buckets(
    rows: DataFrame, bucket: Column, buckets_df: DataFrame
) -> DataFrame:
    """Keep the rows whose bucket is in ``buckets_df``, which is broadcast as a bitmap of 64-bit words."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("_bucket") % 64).cast("int")
    )
    bitmap = materialize(
        buckets_df.groupBy(F.shiftright("_bucket", 6).alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    join_condition = (F.shiftright(bucket, 6) == F.col("_word")) & (
        F.getbit("_bits", (bucket % 64).cast("int")) == 1
    )
    return rows.join(F.broadcast(bitmap), join_condition, "left_semi")


def _union_sides(table_df: DataFrame, file_df: DataFrame) -> DataFrame:
    require_no_column_conflicts(table_df.columns, _INTERNAL_COLUMNS)
    return table_df.withColumn("_in_table", F.lit(True)).unionByName(
        file_df.withColumn("_in_table", F.lit(False))
    )


def _count_occurrences(table_df: DataFrame, file_df: DataFrame) -> DataFrame:
    """Return each distinct row from either side with its ``_table_count`` and ``_file_count``.

    The comparison is null-safe and uses a single aggregation, so duplicates are combined before the shuffle.
    """
    in_table = F.col("_in_table")
    return (
        _union_sides(table_df, file_df)
        .groupBy(*map(named, table_df.columns))
        .agg(
            F.count_if(in_table).alias("_table_count"),
            F.count_if(~in_table).alias("_file_count"),
        )
    )


def _reported_row_count(mode: DifferenceMode) -> Column:
    table_count = F.col("_table_count")
    file_count = F.col("_file_count")
    row_count = {
        "unique": (table_count == 1) & (file_count == 0),
        "distinct": file_count == 0,
        "all": table_count - file_count,
    }[mode]
    return F.greatest(row_count.cast("long"), F.lit(0))


def _prefix_columns(rows: DataFrame, prefix: str, **columns: Column) -> list[Column]:
    require_no_column_conflicts(rows.columns, (prefix + name for name in columns))
    return [column.alias(prefix + name) for name, column in columns.items()]


def _profile_side(side: str, rows: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(named(name)).alias("non_null_count"),
        )
        for name, data_type in rows.dtypes
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
