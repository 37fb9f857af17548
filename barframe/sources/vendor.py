"""Read and parse market data vendor exports: one CSV file per ticker, named ``<ticker>.csv``.

Each file has a header, two extra header lines starting with ``Ticker`` and ``Date``, and then one line
per bar with the date first. Column order varies between files, and failed downloads leave empty
files or error pages, so each file is read as text and parsed against its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barframe.functions.dates import to_utc_timestamp_ntz, parse_utc_date
from barframe.functions.numbers import holds
from barframe.operators.history import with_typed_values
from barframe.operators.validation import ValidationResult, evaluate_once, validate
from barframe.schemas import BAR_VALUE_COLUMNS, BARS_SCHEMA
from barframe.sources.inventory import list_files
from barframe.sources.scans import read_files

DAILY_SPAN = "5d"
FULL_SPAN = "3y"
DAILY_SESSIONS = 5

# Sort key for parsed lines, oldest first.
LINE_ORDER_COLUMNS = ("fetched_at", "export_id", "line_no")

# Vendor column names for the bar values, and the first fields of the two extra header lines.
_VALUE_HEADERS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
}
_EXTRA_HEADER_CELLS = ("Ticker", "Date")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)


def read_exports(files: DataFrame, fetch_span: str) -> DataFrame:
    """Read inventory files as export rows, using modification time as fetch time. Unreadable files have null text."""
    return _to_exports(read_files(files), fetch_span)


def read_all_exports(spark: SparkSession, folder: str, fetch_span: str) -> DataFrame:
    """Recursively read every file under ``folder`` as an export row, regardless of name or size."""
    return read_exports(list_files(spark, folder), fetch_span)


def read_export_stream(
    reader: DataStreamReader, folder: str, fetch_span: str
) -> DataFrame:
    """Stream export rows from ``folder``. Files matching ``is_hidden_from_streams`` are not included."""
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _to_exports(
        files.withColumnRenamed("modificationTime", "modified_at"), fetch_span
    )


def is_hidden_from_streams() -> Column:
    """Return whether Spark's file source may skip a listed file because it is empty or has a hidden path component."""
    return (F.col("size_bytes") == 0) | F.concat_ws("/", "folder", "file_name").rlike(
        r"(\A|/)[._]"
    )


def export_id() -> Column:
    """Hash a file's path and modification time into an ID that also distinguishes re-downloads to the same path."""
    return F.xxhash64("path", "modified_at").alias("export_id")


def with_ticker(exports: DataFrame) -> DataFrame:
    """Add a ``ticker`` column derived from the file name."""
    return exports.withColumn("ticker", F.regexp_replace("file_name", r"\.csv\z", ""))


def has_bars() -> Column:
    """Return whether a file has any line with a valid date. Short-circuits on the first match."""
    return holds(
        F.exists(
            _data_lines(F.col("file_text")),
            lambda line: parse_utc_date(_first_cell(line)).isNotNull(),
        )
    )


def extract_bar_dates(file_text: Column) -> Column:
    """Extract the valid dates from a file's lines without parsing the other fields."""
    return F.array_compact(
        F.transform(
            _data_lines(file_text), lambda line: parse_utc_date(_first_cell(line))
        )
    )


def parse_lines(exports: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. Malformed rows have a null date and keep the raw ``line``.

    File lengths vary widely, so lines are rebalanced before their fields are parsed to avoid skew.
    """
    value_headers = F.slice(
        F.split(F.col("lines")[0], ","), 2, F.octet_length(F.col("lines")[0])
    )
    positions = [
        F.nullif(F.array_position("value_headers", _VALUE_HEADERS[name]), F.lit(0))
        for name in BAR_VALUE_COLUMNS
    ]
    line = F.col("line")
    line_no = (F.col("position") + 1).alias("line_no")
    lines = (
        with_ticker(exports)
        .withColumn("lines", _split_lines(F.col("file_text")))
        .withColumn("value_headers", value_headers)
        .withColumn("value_positions", F.array(*positions))
        .select("*", F.posexplode_outer("lines").alias("position", "line"))
        .filter(
            (F.col("position") > 0)
            & (line != "")
            & ~_first_cell(line).isin(*_EXTRA_HEADER_CELLS)
        )
        .hint("rebalance")
        .withColumn("bar_date", evaluate_once(parse_utc_date(_first_cell(line))))
        .withColumn("cells", F.split(line, ","))
    )
    fields = {
        name: F.get("cells", F.col("value_positions")[index])
        for index, name in enumerate(BAR_VALUE_COLUMNS)
    }
    typed_df = with_typed_values(lines.withColumns(fields))
    malformed_line = F.when(F.col("bar_date").isNull(), line).alias("line")
    return typed_df.select(
        "export_id",
        "file_name",
        "fetched_at",
        line_no,
        malformed_line,
        *BARS_SCHEMA.names
    )


def validate_lines(lines: DataFrame) -> ValidationResult:
    """Split parsed lines into bars (with ``LINE_ORDER_COLUMNS``) and null-date rejects (with file and line number)."""
    bars, invalid_lines = validate(lines, F.col("bar_date").isNotNull())
    return ValidationResult(
        bars.select(*LINE_ORDER_COLUMNS, *BARS_SCHEMA.names),
        invalid_lines.select("export_id", "file_name", "line_no", "line"),
    )


def parse_daily_lines(exports: DataFrame) -> DataFrame:
    """Parse the lines of daily exports only."""
    return parse_lines(exports.filter(F.col("fetch_span") == DAILY_SPAN))


def build_load_audit(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each export with its valid and invalid line counts, date range and ``load_status``."""
    line_stats = lines.groupBy("export_id").agg(
        F.count("bar_date").alias("bar_lines"),
        F.count_if(F.col("bar_date").isNull()).alias("bad_lines"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
    status = (
        F.when(F.col("bar_lines") == 0, "failed")
        .when(F.col("bad_lines") > 0, "partial")
        .otherwise("ok")
    )
    audit_df = (
        with_ticker(exports)
        .select("export_id", "ticker")
        .join(line_stats, "export_id", "left")
    )
    return audit_df.fillna(0, ["bar_lines", "bad_lines"]).withColumn(
        "load_status", status
    )


def _to_exports(files: DataFrame, fetch_span: str) -> DataFrame:
    return files.select(
        export_id(),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(fetch_span).alias("fetch_span"),
        to_utc_timestamp_ntz(F.col("modified_at")).alias("fetched_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def _split_lines(file_text: Column) -> Column:
    return F.split(F.replace(file_text, F.lit("\r\n"), F.lit("\n")), "\n")


def _data_lines(file_text: Column) -> Column:
    return F.slice(_split_lines(file_text), 2, F.octet_length(file_text))


def _first_cell(line: Column) -> Column:
    return F.substring_index(line, ",", 1)
