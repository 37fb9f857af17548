"""Read broker holdings exports, stored as one directory per account and one CSV file per export."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.numbers import parse_double, parse_long
from barframe.functions.text import named
from barframe.operators.keyed import last_per_key
from barframe.scratch import materialize
from barframe.sources.delimited import FileFormat, parse_records, read_listed_records
from barframe.sources.inventory import list_files

# Header names in a broker's export.
INSTRUMENT = "Instrument"
QUANTITY = "Qty."
AVERAGE_COST = "Avg. cost"
INVESTED = "Invested"

_FORMAT = FileFormat(escape='"', null_tokens=("",), trim=False)


class CurrentHoldings(NamedTuple):
    """Each account's ``file_count`` and latest ``file_name``, plus those files' parsed rows and malformed records."""

    accounts: DataFrame
    lines: DataFrame
    malformed: DataFrame


def read_holdings(spark: SparkSession, path: str) -> CurrentHoldings:
    """Read current holdings from one account directory, or from a root with account directories at any depth.

    ``account_id`` is the directory's path relative to ``path``, or its name if it is ``path`` itself. For each account,
    only the file whose name sorts last is opened, even if it is empty. Unparseable numbers become null.
    Rows with too many cells and files that cannot be opened are reported as malformed.
    """
    account_id = F.coalesce(
        F.nullif("folder", F.lit("")), F.element_at(F.split("path", "/"), -2)
    ).alias("account_id")
    latest_per_account = last_per_key(
        list_files(spark, path).select(account_id, "file_name", "path", "size_bytes"),
        ["account_id"],
        "file_name",
        F.count("*").alias("file_count"),
    )
    latest_files = materialize(
        latest_per_account.withColumn(
            "file_id", F.concat_ws("/", "account_id", "file_name")
        )
    )

    records = read_listed_records(latest_files, _FORMAT)
    parsed, malformed = parse_records(
        records, (INSTRUMENT, QUANTITY, AVERAGE_COST, INVESTED), _FORMAT, eager=True
    )
    holdings = parsed.select(
        F.xxhash64("file_id", "record_no").alias("holding_id"),
        F.regexp_replace("file_id", r"/[^/]*+\z", "").alias("account_id"),
        F.substring_index("file_id", "/", -1).alias("file_name"),
        named(INSTRUMENT).alias("instrument"),
        parse_long(named(QUANTITY)).alias("qty"),
        parse_double(named(AVERAGE_COST)).alias("avg_cost"),
        parse_double(named(INVESTED)).alias("invested"),
    )
    return CurrentHoldings(
        latest_files.select("account_id", "file_count", "file_name"),
        holdings,
        malformed,
    )
