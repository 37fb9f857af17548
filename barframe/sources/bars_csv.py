"""Read and write price history as CSV files with a header row."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barframe.functions.dates import parse_utc_date
from barframe.functions.numbers import holds
from barframe.operators.history import with_finite_prices, with_typed_values
from barframe.operators.validation import evaluate_once
from barframe.schemas import BARS_SCHEMA, LONG, TEXT, build_schema
from barframe.scratch import materialize
from barframe.sources import filesystem
from barframe.sources.hidden import read_hidden_records
from barframe.sources.tables import (
    VersionedTable,
    get_compression_options,
    create_empty_df,
)

# Mapping from CSV header names to bar columns, and the two supported column orders.
HEADER_TO_COLUMN = {
    "Date": "bar_date",
    "Ticker": "ticker",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Volume": "volume",
}
HISTORY_LAYOUT = ("Date", "Ticker", "Close", "High", "Low", "Open", "Volume")
DOWNLOAD_LAYOUT = ("Date", "Close", "High", "Low", "Open", "Volume", "Ticker")

_CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a nullValue that never occurs, an empty cell is still null but a quoted empty cell is an empty string.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0"}
_ROWS_PER_FILE = 2_000_000
_BYTES_PER_LINE = 64
# Marker file indicating that a table version has no quoted line breaks, so its files are splittable.
_SPLITTABLE_MARKER = "_ONE_LINE_PER_BAR"
_LINE_ORDER_SCHEMA = build_schema(file_block_start=LONG, row=LONG)
_BARS_WITH_SOURCE_SCHEMA = StructType(
    [*BARS_SCHEMA, *build_schema(source_file=TEXT, line_order=_LINE_ORDER_SCHEMA)]
)


def write_bars_csv(
    bars: DataFrame,
    path: str,
    layout: Sequence[str] = HISTORY_LAYOUT,
    append: bool = False,
    **options: str,
) -> None:
    """Write bars to a new directory or append to an existing one. To overwrite a history, use ``BarsCsvTable``."""
    csv_df = with_finite_prices(bars).select(
        *(F.col(HEADER_TO_COLUMN[header]).alias(header) for header in layout)
    )
    rows_per_file = _ROWS_PER_FILE
    if "compression" in options:
        # Compressed files are not splittable, so cap each at roughly one input partition of uncompressed text.
        max_partition_bytes = filesystem.get_conf_bytes(
            bars.sparkSession, "spark.sql.files.maxPartitionBytes"
        )
        rows_per_file = min(rows_per_file, max_partition_bytes // _BYTES_PER_LINE + 1)
    writer = csv_df.write.options(
        header=True, maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS, **options
    )
    writer.csv(path, mode="append" if append else "errorifexists")


def needs_multi_line() -> Column:
    """Return whether a bar's ticker contains a line break, which makes its CSV file non-splittable."""
    return F.col("ticker").contains("\n") | F.col("ticker").contains("\r")


class BarsCsvTable(VersionedTable):
    """A CSV-backed price history table. New versions use ``layout``; existing ones may use either layout."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Sequence[str] = HISTORY_LAYOUT
    ):
        super().__init__(spark, path, BARS_SCHEMA)
        self._layout = layout

    def _save(self, rows: DataFrame, version_dir: str) -> None:
        multiline_metrics = Observation()
        observed = rows.observe(
            multiline_metrics, F.count_if(needs_multi_line()).alias("bars")
        )
        write_bars_csv(
            observed, version_dir, self._layout, **get_compression_options(rows, "csv")
        )
        if not multiline_metrics.get["bars"]:
            filesystem.create_empty_file(
                self.spark, f"{version_dir}/{_SPLITTABLE_MARKER}"
            )

    def _load(self, version_dir: str, schema: StructType | None) -> DataFrame:
        layout = self.spark.read.csv(version_dir, header=True).columns
        csv_schema = StructType(
            [
                StructField(header, BARS_SCHEMA[HEADER_TO_COLUMN[header]].dataType)
                for header in layout
            ]
        )
        multi_line = not filesystem.exists(
            self.spark, f"{version_dir}/{_SPLITTABLE_MARKER}"
        )
        reader = self.spark.read.options(
            header=True, enforceSchema=False, multiLine=multi_line, **_CSV_READ_OPTIONS
        )
        return (
            reader.csv(version_dir, csv_schema, mode="FAILFAST")
            .withColumnsRenamed(HEADER_TO_COLUMN)
            .select(BARS_SCHEMA.names)
        )


def read_bars_csv(
    spark: SparkSession, path: str, missing_ok: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read typed bars from a CSV file, a directory of CSV files in any mix of layouts, or a ``BarsCsvTable``.

    Columns are resolved from each file's first line. The read fails if that line is not a header, or if a
    different header appears later. Unparseable values become null. ``source_file`` and ``line_order`` record
    each row's origin. With ``missing_ok``, a missing path returns an empty DataFrame. ``multi_line`` is only
    needed for quoted line breaks and disables file splitting. Hidden files in a directory are read too.
    """
    if missing_ok and not filesystem.exists(spark, path):
        return create_empty_df(spark, _BARS_WITH_SOURCE_SCHEMA)
    path = (BarsCsvTable(spark, path).versions() or [path])[-1]
    hidden_records = read_hidden_records(
        spark, path, multi_line, markers=[_SPLITTABLE_MARKER]
    )
    headers = materialize(_read_headers(spark, path, hidden_records))
    num_columns = headers.agg(F.max(F.size("header"))).first()[0] or len(
        HEADER_TO_COLUMN
    )
    lines = _read_cells(spark, path, hidden_records, num_columns, multi_line)

    positions = headers.withColumns(
        {
            name: F.array_position("header", header)
            for header, name in HEADER_TO_COLUMN.items()
        }
    )
    bar_struct = F.struct(
        *(F.get("cells", F.col(name) - 1).alias(name) for name in BARS_SCHEMA.names)
    )
    bar_or_error = evaluate_once(
        F.when(F.col("fault").isNull(), bar_struct).otherwise(
            F.raise_error(F.col("fault"))
        )
    )
    data_rows = lines.filter(~holds(_is_header(F.col("cells")))).join(
        positions, "file_id"
    )
    typed_bars = with_typed_values(
        data_rows.withColumn("bar", bar_or_error).select(
            "bar.*", "source_file", "line_order"
        )
    )
    bars = typed_bars.withColumn("bar_date", parse_utc_date(F.col("bar_date")))
    return bars.select(_BARS_WITH_SOURCE_SCHEMA.names)


def read_histories(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union several CSV price histories as input for ``deduplicate_bars``.

    ``basket_id`` is the index of a row's source in ``paths``, and ``row_id`` sorts in read order, so
    earlier sources and then earlier lines take precedence. Rows with a null ticker are dropped.
    """
    source_dfs = [
        read_bars_csv(spark, path).withColumn("basket_id", F.lit(index).cast("long"))
        for index, path in enumerate(paths)
    ]
    row_id = F.struct("basket_id", "source_file", "line_order").alias("row_id")
    bars = reduce(DataFrame.union, source_dfs).filter(F.col("ticker").isNotNull())
    return bars.select(row_id, "basket_id", *BARS_SCHEMA.names)


def _read_cells(
    spark: SparkSession,
    path: str,
    hidden_records: DataFrame | None,
    num_columns: int,
    multi_line: bool,
) -> DataFrame:
    """Read each record's ``file_id``, ``line_order`` and leading ``cells``. Hidden files use the same parser."""
    schema = build_schema(**{f"cell_{index}": TEXT for index in range(num_columns)})
    cells = F.array(*schema.names).alias("cells")
    lines = spark.read.csv(
        path, schema, multiLine=multi_line, **_CSV_READ_OPTIONS
    ).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        ).alias("line_order"),
        cells,
    )
    if hidden_records is None:
        return lines
    parsed = evaluate_once(
        F.from_csv("record", schema.toDDL(), _CSV_READ_OPTIONS)
    ).alias("parsed")
    line_order = (
        F.struct(F.lit(0), "record_no").cast(_LINE_ORDER_SCHEMA).alias("line_order")
    )
    flattened = hidden_records.select("file_id", line_order, parsed).select(
        "file_id", "line_order", "parsed.*"
    )
    return lines.union(flattened.select("file_id", "line_order", cells))


def _read_headers(
    spark: SparkSession, path: str, hidden_records: DataFrame | None
) -> DataFrame:
    """Read each file's ``header``, setting ``fault`` if the file does not start with one or its headers conflict."""
    lines = spark.read.text(path).select(
        "_metadata.file_path", F.monotonically_increasing_id(), "value"
    )
    visible_headers = _extract_headers(
        lines.toDF("file_id", "record_no", "record"),
        filesystem.normalize_uri(F.col("file_id")),
    )
    return (
        visible_headers
        if hidden_records is None
        else visible_headers.union(_extract_headers(hidden_records, F.col("file_id")))
    )


def _extract_headers(records: DataFrame, source_file: Column) -> DataFrame:
    line_no = F.col("line")
    cells = F.split(F.translate("record", '\ufeff"', ""), ",")
    lines = records.select(
        "file_id",
        F.when(F.trim("record") != "", F.col("record_no")).alias("line"),
        F.when(F.col("record").contains("Date") & _is_header(cells), cells).alias(
            "header"
        ),
    )
    headers = F.collect_set("header")
    starts_with_header = F.min_by(F.col("header").isNotNull(), line_no)
    missing_header_error = F.when(~starts_with_header, "no header with Date and Ticker")
    header_error = missing_header_error.when(
        F.size(headers) > 1, "a second, different header"
    )
    return lines.groupBy("file_id").agg(
        source_file.alias("source_file"),
        F.get(headers, 0).alias("header"),
        F.concat(header_error, F.lit(" in "), source_file).alias("fault"),
    )


def _is_header(cells: Column) -> Column:
    """Return whether the cells form a header row, allowing for a byte-order mark left by file concatenation."""
    has_date, has_ticker = (
        F.arrays_overlap(cells, F.lit([name, f"\ufeff{name}"]))
        for name in ("Date", "Ticker")
    )
    return has_date & has_ticker
