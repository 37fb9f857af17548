"""Text helpers for formatting reports and handling externally supplied column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def require_no_column_conflicts(
    input_columns: Iterable[str], added_columns: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an added column has the same name as an input column, ignoring case."""
    if conflicts := {name.lower() for name in input_columns} & {
        name.lower() for name in added_columns
    }:
        raise ValueError(
            f"the result adds columns that the input already has: {', '.join(sorted(conflicts))}"
        )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def two_decimals(value: Column) -> Column:
    """Format a number to two decimal places, rounding half away from zero and preserving nulls."""
    return F.when(value.isNotNull(), F.format_string("%.2f", value))


def fill_not_available(text: Column) -> Column:
    """Replace nulls with ``N/A``."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def format_value_with_percent(value: Column, change_pct: Column) -> Column:
    """Format a value and its percent change, e.g. ``1250.50(-3.20%)``. Returns null if either is null."""
    return F.concat(
        two_decimals(value), F.lit("("), two_decimals(change_pct), F.lit("%)")
    )
