"""Reconcile a warehouse table against its source files."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from barframe.functions.text import named
from barframe.jobs.rejects import quarantine_rejects
from barframe.operators.reconcile import (
    FILE_SIDE,
    TABLE_SIDE,
    DifferenceMode,
    TraceRequest,
    as_trimmed_text,
    profile_columns,
    table_minus_file,
    trace_requests,
)
from barframe.sources.delimited import FileFormat, collect_header_names, parse_records
from barframe.sources.tables import publish_table

logger = logging.getLogger(__name__)


class ReconciliationResult(NamedTuple):
    """Table rows missing from the files, a column profile of both sides and those rows, and an optional trace."""

    unmatched: DataFrame
    profile: DataFrame
    traced: DataFrame | None


def reconcile_table(
    records: DataFrame,
    file_format: FileFormat,
    table: DataFrame | str,
    output: str,
    columns: Sequence[str] | None = None,
    mode: DifferenceMode = "unique",
    requests: Sequence[TraceRequest] = (),
    trace_prefix: str = "",
) -> ReconciliationResult:
    """Compare a table, given as a DataFrame or catalog name, with the records in its source files.

    Only ``columns`` are read from the table, defaulting to those in the file headers. Writes ``unmatched``,
    ``profile`` and ``rejected_records`` under ``output``. If ``requests`` are given, also writes ``traced`` with
    both sides' rows for each request; ``trace_prefix`` prevents its added columns from colliding with the table's.
    """
    if isinstance(table, str):
        table = records.sparkSession.table(table)
    if not columns and file_format.header:
        columns = collect_header_names(records)
    columns = columns or table.columns
    compare_columns = [named(name) for name in columns]

    parsed, malformed = parse_records(records, columns, file_format, eager=True)
    quarantine_rejects(malformed, f"{output}/rejected_records")
    file_rows = parsed.select(compare_columns)
    table_rows = table.select(compare_columns)
    unmatched = publish_table(
        table_minus_file(as_trimmed_text(table_rows), file_rows, mode),
        f"{output}/unmatched",
    )
    profile_inputs = {
        FILE_SIDE: file_rows,
        TABLE_SIDE: table_rows,
        "unmatched": unmatched,
    }
    profile = publish_table(profile_columns(profile_inputs), f"{output}/profile")
    traced = None
    if requests:
        requested_rows = trace_requests(
            as_trimmed_text(table_rows), file_rows, requests, mode, trace_prefix
        )
        traced = publish_table(requested_rows, f"{output}/traced")
    logger.info("Compared %s; the results are in %s", ", ".join(columns), output)
    return ReconciliationResult(unmatched, profile, traced)
