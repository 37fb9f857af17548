"""Read delimited files into string columns using warehouse-style format options.

Spark's CSV reader maps columns by position across all files, accepts one null token, cannot skip leading
lines and cannot distinguish a record with too many cells from one with too few. This module therefore loads
in two steps: split files into records tagged with their file's ``header``, then parse records into columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.text import named, strip
from barframe.operators.keyed import balanced_join
from barframe.operators.validation import ValidationResult, evaluate_once, validate
from barframe.scratch import materialize
from barframe.sources import scans
from barframe.sources.inventory import list_files
from barframe.sources.pieces import SPLIT_KEY_COLUMNS
from barframe.sources.quoted_lines import assemble_records, strip_line_ending

_MAX_COLUMNS = 10_000
# Sentinel record number for a file that could not be read.
_UNREAD = -1


@dataclass(frozen=True)
class FileFormat:
    """Format options. ``quote`` and ``escape`` are single characters; ``trim`` strips whitespace around cells."""

    delimiter: str = ","
    header: bool = True
    skip_lines: int = 0
    quote: str = '"'
    escape: str = "\\"
    encoding: str = "UTF-8"
    null_tokens: tuple[str, ...] = ("NULL", "null", "")
    skip_blank_lines: bool = True
    multi_line: bool = True
    trim: bool = True

    def __post_init__(self) -> None:
        if not self.delimiter or len(self.quote) != 1 or len(self.escape) != 1:
            raise ValueError(
                "a format needs a delimiter, one quote character and one escape character"
            )


def split_records(
    files: DataFrame, file_format: FileFormat = FileFormat()
) -> DataFrame:
    """Split files, given as rows of ``file_id`` and ``file_text``, into records.

    File sizes vary widely, so the records are rebalanced across partitions before parsing.
    """
    return _split_texts(
        files.withColumn("read_error", F.lit(None).cast("string")), file_format
    )


def read_records(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = FileFormat(),
    whole_file_bytes: int = scans.WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read records from all files at ``path``, using each file's path as its ``file_id``."""
    files = list_files(spark, path).withColumn("file_id", F.col("path"))
    return read_listed_records(files, file_format, whole_file_bytes)


def read_listed_records(
    files: DataFrame,
    file_format: FileFormat = FileFormat(),
    whole_file_bytes: int = scans.WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from the files listed by ``file_id``, ``path`` and ``size_bytes``. No other files are opened.

    Files of any size are read as parallel splits. Multiline records make that require a shuffle, so in that case files
    up to ``whole_file_bytes`` are read whole. UTF-16 and UTF-32 files are always read whole, up to 2 GB each.
    A file that cannot be opened produces one malformed record containing the error message.
    """
    if file_format.encoding.upper().startswith(("UTF-16", "UTF-32")):
        return _split_whole_files(scans.read_files(files), file_format)
    small_files, large_files = validate(
        files, scans.fits_one_task(whole_file_bytes if file_format.multi_line else 0)
    )
    if large_files.isEmpty():
        return _split_whole_files(scans.read_files(small_files), file_format)
    readable_files, failed_files = validate(
        materialize(scans.peek_files(large_files)), F.col("read_error").isNull()
    )
    line = scans.strip_bom(_decode_content(F.col("value"), file_format)).alias("line")
    lines = scans.read_splits(readable_files, "\n").select(
        *SPLIT_KEY_COLUMNS, "serial", line, "is_ended"
    )
    large_file_records = (
        _build_multiline_records
        if file_format.multi_line
        else _build_single_line_records
    )(lines, file_format)
    return _split_whole_files(
        scans.read_files(small_files).union(failed_files), file_format
    ).union(large_file_records)


def collect_header_names(records: DataFrame) -> list[str]:
    """Collect the distinct column names across all headers, ordered by their leftmost position."""
    cells = (
        records.select("header")
        .distinct()
        .select(F.posexplode("header").alias("position", "name"))
    )
    names_df = (
        cells.groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
    )
    column_names = [row.name for row in names_df.take(_MAX_COLUMNS + 1)]
    if len(column_names) > _MAX_COLUMNS:
        raise ValueError(
            f"the headers name over {_MAX_COLUMNS} columns; do the files have a header?"
        )
    return column_names


def parse_records(
    records: DataFrame,
    columns: Sequence[str],
    file_format: FileFormat = FileFormat(),
    eager: bool = False,
) -> ValidationResult:
    """Parse records into string ``columns`` plus ``file_id`` and ``record_no``, rejecting those with too many cells.

    Columns are resolved by header name, or by position for headerless files, and missing cells are null.
    Null tokens are matched before whitespace is trimmed, so a padded token remains a string.
    ``eager`` materializes the parsed result, for callers that read it more than once.
    """
    if not file_format.header:
        records = records.withColumn("header", F.lit(list(columns)))
    origin_columns = ("file_id", "record_no")
    cells = [F.get("cells", F.array_position("header", name) - 1) for name in columns]
    is_malformed = (F.size("cells") > F.size("header")) | (
        F.col("record_no") == _UNREAD
    )
    tokenized = records.withColumn(
        "cells", evaluate_once(_split_cells(F.col("record"), file_format))
    ).select(
        F.struct(*origin_columns).alias("_origin"),
        F.when(is_malformed, F.col("record")).alias("_malformed"),
        *(
            _unquote(cell, file_format).alias(name)
            for name, cell in zip(columns, cells)
        ),
    )
    parsed = tokenized.withColumns(
        {name: _parse_cell(named(name), file_format) for name in columns}
    )
    accepted, rejected = validate(
        materialize(parsed) if eager else parsed, F.col("_malformed").isNull()
    )
    return ValidationResult(
        accepted.select(
            *(f"_origin.{name}" for name in origin_columns if name not in columns),
            *map(named, columns),
        ),
        rejected.select("_origin.*", F.col("_malformed").alias("record")),
    )


class _FormatPatterns:
    """Regex patterns for a file format. Possessive quantifiers prevent stack overflows on long cells."""

    def __init__(self, file_format: FileFormat):
        delimiter, quote, escape = map(
            _escape_regex,
            (file_format.delimiter, file_format.quote, file_format.escape),
        )
        line_end = "" if file_format.multi_line else r"\n"
        escaped = "" if escape == quote else rf"|{escape}[{quote}{escape}]?+"
        inside_quotes = rf"(?:[^{quote}{escape}{line_end}]++|{quote}{quote}{escaped})*+"
        unquoted = rf"(?:[^{_escape_regex(file_format.delimiter[0])}\r\n]++|(?!{delimiter}|\r\n)[^\n])*+"
        cell = rf"(?:{quote}{inside_quotes}{quote})?+{unquoted}"
        closed_cell = rf"(?:{quote}{inside_quotes}{quote}|(?!{quote})){unquoted}"

        self.record = rf"(?!\z)({cell}(?:{delimiter}{cell})*+)(?:\r?\n|\z)"
        self.ends_in_quotes = (
            rf"\A(?:{closed_cell}{delimiter})*+{quote}{inside_quotes}\z"
        )
        self.closes_quotes = rf"\A{inside_quotes}{quote}"
        self.delimited_cell = rf"{delimiter}({cell})"
        self.quoting = (
            rf"\A{quote}|{quote}({quote})|{escape}([{quote}{escape}])|{quote}\s*+\z"
        )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)


def _split_cells(
    record: Column, file_format: FileFormat, unquoted: bool = False
) -> Column:
    delimited = F.concat(F.lit(file_format.delimiter), record)
    cells = F.regexp_extract_all(
        delimited, F.lit(_FormatPatterns(file_format).delimited_cell), 1
    )
    return (
        F.transform(cells, lambda cell: _unquote(cell, file_format))
        if unquoted
        else cells
    )


def _unquote(cell: Column, file_format: FileFormat) -> Column:
    unquoted = F.regexp_replace(cell, _FormatPatterns(file_format).quoting, "$1$2")
    return F.when(cell.startswith(file_format.quote), unquoted).otherwise(cell)


def _parse_cell(cell: Column, file_format: FileFormat) -> Column:
    return F.when(
        ~cell.isin(list(file_format.null_tokens)),
        strip(cell) if file_format.trim else cell,
    )


def _decode_content(content: Column, file_format: FileFormat) -> Column:
    if file_format.encoding.upper() in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, file_format.encoding)


def _split_whole_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    return _split_texts(
        files.withColumn("file_text", _decode_content(F.col("content"), file_format)),
        file_format,
    )


def _split_texts(files: DataFrame, file_format: FileFormat) -> DataFrame:
    preamble = (
        rf"{scans.BYTE_ORDER_MARK}?(?:[^\n]*+(?:\n|\z)){{{file_format.skip_lines}}}"
    )
    text = F.regexp_replace("file_text", preamble, "")
    records = F.regexp_extract_all(text, F.lit(_FormatPatterns(file_format).record), 1)
    if file_format.skip_blank_lines:
        records = F.array_remove(records, "")
    error_fallbacks = {
        "record_no": F.coalesce("record_no", F.lit(_UNREAD)),
        "record": F.coalesce("record", "read_error"),
    }
    return (
        files.select("file_id", "read_error", records.alias("records"))
        .withColumn(
            "header", _split_cells(F.get("records", 0), file_format, unquoted=True)
        )
        .select(
            "file_id",
            "header",
            F.posexplode_outer("records").alias("record_no", "record"),
            "read_error",
        )
        .filter(
            (F.col("record_no") >= int(file_format.header))
            | F.col("read_error").isNotNull()
        )
        .withColumns(error_fallbacks)
        .drop("read_error")
        .hint("rebalance")
    )


def _build_multiline_records(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Reassemble lines from file splits into the same records that a whole-file read would produce."""
    patterns = _FormatPatterns(file_format)
    line = F.col("line")
    quote_flags = {
        "opens": line.rlike(patterns.ends_in_quotes),
        "stays_open": F.concat(F.lit(file_format.quote), line).rlike(
            patterns.ends_in_quotes
        ),
        "can_close": line.rlike(patterns.closes_quotes),
    }
    records = assemble_records(
        lines.withColumns(quote_flags),
        file_format.skip_lines,
        file_format.skip_blank_lines,
    )
    header = _split_cells(F.col("record"), file_format, unquoted=True).alias("header")
    headers = materialize(
        records.filter(F.col("record_no") == 0).select("file_id", header)
    )
    data_rows = records.filter(F.col("record_no") >= int(file_format.header))
    return balanced_join(data_rows, headers, ["file_id"], "inner").select(
        "file_id", "header", "record_no", "record"
    )


def _build_single_line_records(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Build one record per line, with increasing but non-consecutive numbers. A file's first split gives the start."""
    # A split is identified by its starting byte offset and has no more lines than bytes, so numbers cannot collide.
    record_no = (F.col("piece") + F.col("serial")).alias("record_no")
    records = lines.select(
        "file_id", "piece", record_no, strip_line_ending().alias("record")
    )
    if file_format.skip_blank_lines:
        records = records.filter(F.col("record") != "")
    first_split_records = records.filter(
        (F.col("piece") == 0) & (F.col("record_no") >= file_format.skip_lines)
    )
    headers = first_split_records.groupBy("file_id").agg(
        (F.min("record_no") + int(file_format.header)).alias("first_record"),
        _split_cells(F.min_by("record", "record_no"), file_format, unquoted=True).alias(
            "header"
        ),
    )
    joined = balanced_join(records, materialize(headers), ["file_id"], "inner")
    return joined.filter(F.col("record_no") >= F.col("first_record")).select(
        "file_id", "header", "record_no", "record"
    )
