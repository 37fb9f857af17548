"""Arithmetic, comparison and parsing helpers that guard against runtime errors and NaN."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values within this tolerance compare as equal, so floating-point error cannot change a rule's result.
TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
# Fast path for common formats, which cannot overflow and need no further validation.
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,18}(\.\d++)?\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above every number, so it would exceed any threshold."""
    return F.when(F.abs(value) < math.inf, value)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def above(value: Column, bound: Column | float) -> Column:
    """Return whether ``value`` exceeds ``bound`` by more than the tolerance."""
    return value - bound > TOLERANCE


def is_below(value: Column, bound: Column | float) -> Column:
    """Return whether ``value`` is below ``bound`` by more than the tolerance."""
    return value - bound < -TOLERANCE


def at_least(value: Column, bound: Column | float) -> Column:
    """Return whether ``value >= bound``, within the tolerance."""
    return value - bound >= -TOLERANCE


def is_at_most(value: Column, bound: Column | float) -> Column:
    """Return whether ``value <= bound``, within the tolerance."""
    return value - bound <= TOLERANCE


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is 0."""
    return percent(new - old, old)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(add, terms)


def determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    """Return the determinant of a 3 x 3 matrix of expressions."""
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def parse_double(text: Column) -> Column:
    """Parse a string as a finite double, or return null. A plain cast would also accept ``1f`` or ``inf``."""
    parsed = text.try_cast("double")
    return F.when(text.rlike(_SHORT_DECIMAL_PATTERN), parsed).when(
        text.rlike(_DECIMAL_PATTERN), finite(parsed)
    )


def parse_long(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null: ``9000.0`` and ``9e3`` give 9000, ``0.5`` gives null."""
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(19,0)").try_cast("long")
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    is_lossless = digits == _significant_digits(rounded.cast("string"))
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("long"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(in_range, F.when(is_lossless, rounded))
    )


def _significant_digits(number_text: Column) -> Column:
    return F.btrim(F.regexp_replace(number_text, r"[eE].*|\D", ""), F.lit("0"))
