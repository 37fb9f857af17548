"""Date parsing that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_date(text: Column) -> Column:
    """Parse a date, or a timestamp with an optional offset, as a UTC date. Return null if invalid.

    The offset is applied before truncating to a date, so midnight at +05:30 maps to the previous day.
    """
    trimmed = F.trim(text)
    epoch_days = F.floor(
        F.unix_seconds(trimmed.try_cast("timestamp_ltz")) / _SECONDS_PER_DAY
    )
    has_no_offset = trimmed.rlike(rf"\A{_DATE_PATTERN}({_TIME_PATTERN})?\z")
    has_offset = trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z")
    return F.when(has_no_offset, trimmed.try_cast("date")).when(
        has_offset, F.date_from_unix_date(epoch_days)
    )


def first_date_in(text: Column) -> Column:
    """Parse the first ``yyyy-MM-dd`` substring as a date, returning null if it is missing or invalid."""
    return parse_date(F.regexp_extract(text, r"\d{4}-\d{2}-\d{2}", 0))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
