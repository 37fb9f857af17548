"""Trading calendar with at most one entry per day, regardless of the number of tickers."""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dates within this many days of the median session use an array lookup. Outliers fall back to a linear scan.
_INDEXED_DAYS = 20_000


@dataclass(frozen=True)
class Sessions:
    """Trading session dates as sorted epoch days, indexed from 0. Both lookups use a constant array."""

    days: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "bar_date") -> "Sessions":
        """Build a calendar from the distinct non-null dates in ``date_col``."""
        return cls(
            tuple(
                sorted(
                    day
                    for (day,) in df.select(F.unix_date(date_col))
                    .dropna()
                    .distinct()
                    .collect()
                )
            )
        )

    def number(self, date: Column) -> Column:
        """Return the index of the first session on or after ``date``, or the session count if it is null or past the end."""
        if not self.days:
            return F.lit(0)
        epoch_day = F.unix_date(date)
        median_day = self.days[len(self.days) // 2]
        indexed_days = range(
            max(self.days[0], median_day - _INDEXED_DAYS),
            min(self.days[-1], median_day + _INDEXED_DAYS) + 1,
        )
        index = F.get(
            _constant_array(bisect_left(self.days, day) for day in indexed_days),
            epoch_day - indexed_days.start,
        )
        if self.days[0] not in indexed_days or self.days[-1] not in indexed_days:
            index = F.coalesce(
                index,
                F.size(
                    F.filter(
                        _constant_array(self.days),
                        lambda session_day: session_day < epoch_day,
                    )
                ),
            )
        return (
            F.when(epoch_day < self.days[0], 0)
            .when(epoch_day <= self.days[-1], index)
            .otherwise(len(self.days))
        )

    def date(self, index: Column) -> Column:
        """Return the date of the session at ``index``, or null if it is out of range."""
        return F.date_from_unix_date(F.get(_constant_array(self.days), index))


def _constant_array(values: Iterable[int]) -> Column:
    # Passing Spark one delimited string is much faster than creating a literal per value.
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast("array<int>")
