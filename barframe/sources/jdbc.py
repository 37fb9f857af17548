"""Parallel JDBC reads, range-partitioned on one column.

Spark's built-in ``partitionColumn`` splits the interval between two bounds into equal strides, which concentrates
skewed data in a few tasks. This module queries the database for quantiles, so partitions have similar row counts.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructType

DEFAULT_CONNECTIONS = 16

PartitionBound = int | Decimal | dt.date


def read_database_table(
    spark: SparkSession, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table using Spark's JDBC ``options``, over up to ``numPartitions`` connections.

    The read is partitioned on ``partitionColumn``, which defaults to the first integral, decimal or date column.
    If ``lowerBound`` is set, Spark handles partitioning. A table with no suitable column is read by a single task.
    Each task runs in its own transaction, so the table must not change during the read.
    """
    if "lowerBound" in options:
        return spark.read.load(format="jdbc", dbtable=table, **options)
    properties = {
        name: value
        for name, value in options.items()
        if name not in ("partitionColumn", "numPartitions")
    }
    unpartitioned_df = spark.read.load(format="jdbc", dbtable=table, **properties)
    name = choose_partition_column(
        unpartitioned_df.schema, options.get("partitionColumn")
    )
    if name is None:
        return unpartitioned_df
    column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        options["url"]
    ).quoteIdentifier(name)
    query = build_quantile_query(
        table, column, int(options.get("numPartitions", DEFAULT_CONNECTIONS))
    )
    bounds = [
        bound
        for (bound,) in spark.read.load(
            format="jdbc", query=query, **properties
        ).collect()
    ]
    return spark.read.jdbc(
        options["url"],
        table,
        predicates=build_range_predicates(column, bounds),
        properties=properties,
    )


def choose_partition_column(
    schema: StructType, requested_column: str | None = None
) -> str | None:
    """Return the requested column, or the first eligible one. Eligible types have exact SQL literals."""
    candidates = [
        field.name
        for field in schema
        if isinstance(field.dataType, (IntegralType, DecimalType, DateType))
    ]
    if requested_column is None:
        return next(iter(candidates), None)
    for name in candidates:
        if name.lower() == requested_column.lower():
            return name
    raise ValueError(
        f"{requested_column} is no column of whole numbers, decimals or dates"
    )


def build_quantile_query(table: str, column: str, num_partitions: int) -> str:
    """Build a query for the upper bound of each of a column's ``num_partitions`` quantile buckets."""
    ntile_expr = f"NTILE({num_partitions:d}) OVER (ORDER BY {column}) AS tile"
    subquery = f"SELECT {column}, {ntile_expr} FROM {table} WHERE {column} IS NOT NULL"
    return f"SELECT MAX({column}) AS cut FROM ({subquery}) tiled GROUP BY tile"


def build_range_predicates(column: str, bounds: Sequence[PartitionBound]) -> list[str]:
    """Build SQL predicates such that every row matches exactly one, including nulls and out-of-range values.

    A value that is the upper bound of several buckets is skewed and gets its own partition.
    """
    sorted_bounds = sorted(bounds)
    skewed_values = (
        bound for bound, next_bound in pairwise(sorted_bounds) if bound == next_bound
    )
    boundaries = sorted(
        {(bound, "<=") for bound in sorted_bounds[:-1]}
        | {(bound, "<") for bound in skewed_values}
    )
    upper_clauses = [
        f"{column} {op} {_to_sql_literal(bound)}" for bound, op in boundaries
    ]
    lower_clauses = [
        f"{column} {'>' if op == '<=' else '>='} {_to_sql_literal(bound)}"
        for bound, op in boundaries
    ]
    ranges = (
        " AND ".join(filter(None, clauses))
        for clauses in zip([None, *lower_clauses], [*upper_clauses, None])
    )
    return [
        f"{column} IS NULL",
        *(condition or f"{column} IS NOT NULL" for condition in ranges),
    ]


def _to_sql_literal(bound: PartitionBound) -> str:
    return (
        f"DATE '{bound.isoformat()}'"
        if isinstance(bound, dt.date)
        else f"{Decimal(bound):f}"
    )
