"""Queries that load, merge and audit the price history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from barframe.operators import audits, history
from barframe.plans.inputs import load_stored_bars, table
from barframe.schemas import BARS_SCHEMA
from barframe.scratch import create_scratch_dir
from barframe.sources.bars_csv import (
    DOWNLOAD_LAYOUT,
    HISTORY_LAYOUT,
    needs_multi_line,
    read_bars_csv,
    write_bars_csv,
)


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all history files by ticker and date, returning each bar with its basket and source row count."""
    return history.deduplicate_bars(table(spark, data_dir, "price_history")).select(
        *BARS_SCHEMA.names, "basket_id", "copies"
    )


def history_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all history rows to one CSV directory, alternating layouts by basket, and read them back."""
    history_df = table(spark, data_dir, "price_history")
    csv_dir = f"{create_scratch_dir(spark)}/history"
    uses_history_layout = F.col("basket_id") % 2 == 0
    write_bars_csv(history_df.filter(uses_history_layout), csv_dir, HISTORY_LAYOUT)
    write_bars_csv(
        history_df.filter(~uses_history_layout), csv_dir, DOWNLOAD_LAYOUT, append=True
    )
    return read_bars_csv(
        spark, csv_dir, multi_line=not history_df.filter(needs_multi_line()).isEmpty()
    ).select(BARS_SCHEMA.names)


def universe_bars_slice(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2024, 1, 2),
    end_date: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Return the bars within a date range for tickers in the universe."""
    in_range_df = history.slice_bars(
        load_stored_bars(spark, data_dir), start=start_date, end=end_date
    )
    return history.restrict_to_universe(
        in_range_df, table(spark, data_dir, "basket_members")
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price history coverage per ticker and overall."""
    return audits.summarize_coverage(table(spark, data_dir, "price_history"))


def history_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history file and ticker for bad rows and gaps that would distort indicators."""
    return audits.audit_file_quality(table(spark, data_dir, "price_history"))


def delta_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that upserting the delta would insert or change."""
    valid_delta_df = history.clean_delta(table(spark, data_dir, "price_delta")).accepted
    return audits.find_pending_revisions(
        load_stored_bars(spark, data_dir), valid_delta_df
    )


def history_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive sessions with no close for each ticker in the universe, and the download to backfill them."""
    return audits.missed_sessions(
        load_stored_bars(spark, data_dir), table(spark, data_dir, "basket_members")
    )
