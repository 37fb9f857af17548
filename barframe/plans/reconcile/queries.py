"""Queries that reconcile the ledger table with its source CSV files."""

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs.reconcile import ReconciliationResult, reconcile_table
from barframe.jobs.rejects import quarantine_rejects
from barframe.operators.reconcile import (
    as_trimmed_text,
    count_differences,
    drill_down,
    table_minus_file,
)
from barframe.plans.inputs import table
from barframe.schemas import LEDGER_TABLE_SCHEMA
from barframe.scratch import create_scratch_dir
from barframe.sources.delimited import FileFormat, parse_records, split_records

_FORMAT = FileFormat()
_COLUMNS = LEDGER_TABLE_SCHEMA.names


def delimited_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger file records as trimmed strings, quarantining records with too many fields."""
    valid_df, malformed_df = parse_records(
        _records(spark, data_dir), _COLUMNS, _FORMAT, eager=True
    )
    quarantine_rejects(malformed_df, create_scratch_dir(spark))
    return valid_df.select("file_id", *_COLUMNS)


def reconcile_file_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that appear exactly once in the ledger table and are missing from its files."""
    return _reconcile_ledger(spark, data_dir).unmatched


def reconcile_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, row count and non-null count for the files, the table and the unmatched rows."""
    return _reconcile_ledger(spark, data_dir).profile


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the table and the files."""
    return count_differences(
        _load_table_side(spark, data_dir), _load_file_side(spark, data_dir)
    )


def reconcile_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct table rows that are missing from the files (``EXCEPT DISTINCT``)."""
    return table_minus_file(
        _load_table_side(spark, data_dir), _load_file_side(spark, data_dir), "distinct"
    )


def reconcile_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a table row in excess of its count in the files (``EXCEPT ALL``)."""
    return table_minus_file(
        _load_table_side(spark, data_dir), _load_file_side(spark, data_dir), "all"
    )


def reconcile_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table and file rows for every ledger entry that has an unmatched row."""
    table_df = _load_table_side(spark, data_dir)
    file_df = _load_file_side(spark, data_dir)
    return drill_down(
        table_df,
        file_df,
        table_minus_file(table_df, file_df).select("entry_ref").dropna(),
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(table(spark, data_dir, "ledger_files"), _FORMAT)


def _load_file_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(
        _records(spark, data_dir), _COLUMNS, _FORMAT, eager=True
    ).accepted.select(_COLUMNS)


def _load_table_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_trimmed_text(table(spark, data_dir, "ledger_table"))


def _reconcile_ledger(spark: SparkSession, data_dir: str) -> ReconciliationResult:
    ledger_df = table(spark, data_dir, "ledger_table")
    return reconcile_table(
        _records(spark, data_dir),
        _FORMAT,
        ledger_df,
        create_scratch_dir(spark),
        _COLUMNS,
    )
