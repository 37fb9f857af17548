"""Sample data builders and Spark test helpers. All tickers and prices are synthetic."""

import datetime as dt
import json
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barframe.schemas import BARS_SCHEMA, VENDOR_EXPORTS_SCHEMA

MONDAY = dt.date(2024, 1, 1)
NAN = float("nan")
INFINITY = float("inf")


def day(number: int) -> dt.date:
    """Return the date ``number`` days after the first Monday of 2024."""
    return MONDAY + dt.timedelta(days=number)


def make_timestamp(number: int, hour: int = 12) -> dt.datetime:
    """Return a timestamp at the given hour on ``day(number)``."""
    return dt.datetime.combine(day(number), dt.time(hour))


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Sequence[Any] | dict[str, Any]],
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Fields omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_bar_rows(
    closes: Iterable[float | None],
    ticker: str = "AAA.NS",
    spread: float = 1,
    volume: int = 100,
) -> list:
    """Build one daily OHLCV row per close, with the high and low ``spread`` above and below it."""
    prices = [
        (None,) * 4 if close is None else (close, close + spread, close - spread, close)
        for close in closes
    ]
    return [
        (ticker, day(day_offset), *ohlc, volume)
        for day_offset, ohlc in enumerate(prices)
    ]


def make_bars_df(
    spark: SparkSession, closes: Iterable[float | None], **kwargs: Any
) -> DataFrame:
    """Build a DataFrame of daily bars using ``make_bar_rows``."""
    return make_df(spark, BARS_SCHEMA, make_bar_rows(closes, **kwargs))


def random_walk(length: int, seed: int, null_share: float = 0.0) -> list[float | None]:
    """Generate closing prices as a random walk from 100, with some unchanged values and optional nulls."""
    rng = random.Random(seed)
    close = 100.0
    closes = []
    for _ in range(length):
        close = (
            close
            if rng.random() < 0.05
            else round(close * rng.lognormvariate(0, 0.02), 2)
        )
        closes.append(None if rng.random() < null_share else close)
    return closes


def make_vendor_csv(rows: Iterable[Sequence[Any]]) -> str:
    """Format rows from ``make_bar_rows`` as vendor CSV text."""
    lines = [
        f"{date},{close},{high},{low},{open_price},{volume}"
        for _, date, open_price, high, low, close, volume in rows
    ]
    return "\n".join(
        [
            "Price,Close,High,Low,Open,Volume",
            "Ticker,X,X,X,X,X",
            "Date,,,,,",
            *lines,
            "",
        ]
    )


def make_exports_df(
    spark: SparkSession, fetch_span: str, files: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Build a vendor exports DataFrame from (ticker, text) pairs, with fetch timestamps in input order."""
    rows = [
        (i, f"{ticker}.csv", fetch_span, make_timestamp(i), text)
        for i, (ticker, text) in enumerate(files)
    ]
    return make_df(spark, VENDOR_EXPORTS_SCHEMA, rows)


def collect_series(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``bar_date``."""
    return [
        value
        for _, value in sorted(
            df.select("bar_date", column).collect(), key=lambda row: row[0]
        )
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Sequence[Any]
) -> list:
    """Evaluate an expression over column ``x`` for each value, returning results in input order."""
    input_df = make_df(spark, f"position int, x {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_tuples(
            input_df.repartition(2).select(F.col("position"), expression)
        )
    ]


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def split_size_conf(size_bytes: int) -> dict[str, str]:
    """Return the Spark config for reading files in input splits of ``size_bytes``."""
    return {
        "spark.sql.files.maxPartitionBytes": str(size_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def count_scanned_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and count the rows its tasks read from files. ``log_dir`` must not exist yet."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in collect_task_metrics(spark, log_dir, action)
    )


def count_shuffled_rows(task_metrics: Iterable[dict]) -> int:
    """Sum the shuffle records written, given the output of ``collect_task_metrics``."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def max_output_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the largest output row count of any operator. ``log_dir`` must not exist yet."""
    stages = (
        event["Stage Info"]
        for event in collect_spark_events(spark, log_dir, action)
        if "Stage Info" in event
    )
    accumulators = (acc for stage in stages for acc in stage["Accumulables"])
    return max(
        int(acc["Value"])
        for acc in accumulators
        if acc["Name"] == "number of output rows"
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return each task's metrics from the event log. ``log_dir`` must not exist yet."""
    return [
        event["Task Metrics"]
        for event in collect_spark_events(spark, log_dir, action)
        if "Task Metrics" in event
    ]


def collect_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` with Spark event logging and return the parsed events. ``log_dir`` must not exist yet."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_text().splitlines()))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)
