"""Utilities for splitting input into accepted and rejected rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.numbers import holds


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two DataFrames."""

    accepted: DataFrame
    rejected: DataFrame


def validate(df: DataFrame, is_valid: Column) -> ValidationResult:
    """Split rows on ``is_valid``, rejecting those where it evaluates to false or null."""
    return ValidationResult(df.filter(is_valid), df.filter(~holds(is_valid)))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not inline expensive parsing into filters."""
    return F.explode(F.array(expression))
