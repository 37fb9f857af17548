"""Window specifications for daily time series."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barframe.functions.text import quoted

_MIN_DAY_SENTINEL = -(2**31)


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys and ordering column of a time series.

    A series has at most one row per day, because rows are deduplicated before windowing. Window
    partition size is therefore bounded by the calendar (25,000 rows for a century of trading sessions)
    regardless of table size or skew, and all windows in a query share one shuffle on ``keys``.
    """

    keys: tuple[str, ...] = ("ticker",)
    date: str = "bar_date"

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by the keys and ordered by date, with no explicit frame."""
        return Window.partitionBy(*self.keys).orderBy(self.date)

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window up to and including the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def before(self) -> WindowSpec:
        """Cumulative window excluding the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, num_rows: int) -> WindowSpec:
        """Return a trailing window of ``num_rows`` rows, including the current row."""
        return self.in_order.rowsBetween(1 - num_rows, Window.currentRow)

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier (lag), or null before the start of the series."""
        return F.lag(column, offset).over(self.in_order)

    def following(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows later (lead), or null past the end of the series."""
        return F.lead(column, offset).over(self.in_order)

    def has_last(self, num_rows: int, column: Column) -> Column:
        """Check that the last ``num_rows`` rows exist and have a non-null ``column``. Cost is independent of ``num_rows``."""
        window_start_day = F.unix_date(self.previous(self.date, num_rows - 1))
        last_null_day = F.unix_date(
            F.max(F.when(column.isNull(), F.col(self.date))).over(self.so_far)
        )
        return F.coalesce(last_null_day, F.lit(_MIN_DAY_SENTINEL)) < window_start_day

    def over_next_days(self, aggregate_sql: str, days: int) -> Column:
        """Aggregate over the rows dated 1 to ``days`` calendar days after the current row.

        Only SQL supports a range frame on a date column; ordering by epoch day would add a sort.
        """
        keys = ", ".join(map(quoted, self.keys))
        frame = f"RANGE BETWEEN 1 FOLLOWING AND {days:d} FOLLOWING"
        return F.expr(
            f"{aggregate_sql} OVER (PARTITION BY {keys} ORDER BY {quoted(self.date)} {frame})"
        )


BY_TICKER = SeriesSpec()
BY_BASKET_AND_TICKER = SeriesSpec(keys=("basket_id", "ticker"))
