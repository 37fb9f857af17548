"""Tests for range partitioning of parallel JDBC reads, using Spark SQL in place of a database."""

from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from barframe.sources.jdbc import build_quantile_query, build_range_predicates
from barframe.sources.locations import load_table
from tests.samples import day, make_df, collect_sorted_tuples

COLUMNS = {
    "long": [-(2**63), *(n**4 for n in range(200)), 2**63 - 1, None],
    "int": [*[7] * 100, *range(100), None, None],
    "date": [*map(day, range(50)), None],
    "decimal(20,10)": [Decimal(n).scaleb(-10) for n in range(-30, 30)],
    "short": [None],
}


@pytest.mark.parametrize(("data_type", "values"), COLUMNS.items())
def test_range_predicates_match_each_row_once_and_limit_skew(spark, data_type, values):
    df = make_df(spark, f"key {data_type}", [(value,) for value in values])
    make_df(
        spark, df.schema, [(value,) for value in values[1:-2]]
    ).createOrReplaceTempView("seen_earlier")
    boundaries = [
        boundary
        for (boundary,) in spark.sql(
            build_quantile_query("seen_earlier", "key", 8)
        ).collect()
    ]
    predicate_results = df.select(
        "key", *map(F.expr, build_range_predicates("key", boundaries))
    ).collect()
    assert all(matches.count(True) == 1 for _, *matches in predicate_results)
    for column_index in range(1, len(predicate_results[0])):
        keys_in_range = [row.key for row in predicate_results if row[column_index]]
        assert len(set(keys_in_range)) <= 1 or len(keys_in_range) <= len(values) / 4


def test_load_table_range_partitions_on_first_eligible_column(spark, monkeypatch):
    df = make_df(
        spark,
        "name string, `the id` long",
        [("a", None), *(("b", n) for n in range(40))],
    )
    captured_args = []
    df.createOrReplaceTempView("ledger")

    def fake_load(_reader, dbtable=None, query=None, **_options):
        return spark.sql(query.replace('"', "`")) if query else spark.table(dbtable)

    def fake_jdbc(_reader, _url, table, predicates, properties):
        captured_args.extend([properties, predicates])
        return reduce(
            DataFrame.union,
            (
                spark.table(table).filter(predicate.replace('"', "`"))
                for predicate in predicates
            ),
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    jdbc_options = {"url": "jdbc:made-up:ledgers"}
    assert collect_sorted_tuples(
        load_table(spark, "ledger", jdbc_options | {"numPartitions": "2"})
    ) == collect_sorted_tuples(df)
    assert captured_args == [
        jdbc_options,
        ['"the id" IS NULL', '"the id" <= 19', '"the id" > 19'],
    ]
    with pytest.raises(ValueError, match="name is no column of whole numbers"):
        load_table(spark, "ledger", jdbc_options | {"partitionColumn": "name"})
