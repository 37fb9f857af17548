"""Data quality checks for the stored price history, the feed that updates it and pending upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.series import BY_BASKET_AND_TICKER, SeriesSpec
from barframe.functions.sessions import Sessions
from barframe.operators.history import (
    DELTA_ORDER,
    deduplicate_bars,
    join_stored_and_fetched,
    restrict_to_universe,
    with_finite_prices,
)
from barframe.operators.keyed import balanced_join
from barframe.schemas import BAR_KEY_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from barframe.scratch import materialize
from barframe.sources.vendor import DAILY_SESSIONS, DAILY_SPAN, FULL_SPAN

QUALITY_COUNTS = (
    "stored_rows",
    "undated_rows",
    "repeated_rows",
    "incomplete_rows",
    "inconsistent_rows",
    "conflicting_rows",
)


def summarize_coverage(history: DataFrame) -> DataFrame:
    """Return the row count, distinct bar count and date range per ticker, plus a total row with ``is_total`` set."""
    per_ticker = (
        _aggregate_by_month(history, ["ticker"])
        .groupBy("ticker")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).alias("bar_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumns({"is_total": F.lit(False), "ticker_count": F.lit(1).cast("long")})
    )
    overall = per_ticker.agg(
        F.lit(True).alias("is_total"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("stored_rows", "bar_count", "ticker_count")
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return per_ticker.unionByName(overall, allowMissingColumns=True).select(
        "is_total",
        "ticker",
        "stored_rows",
        "bar_count",
        "ticker_count",
        "first_date",
        "last_date",
    )


def audit_file_quality(history: DataFrame) -> DataFrame:
    """Count the rows that would distort indicators and find the longest date gap, per history file and ticker."""
    bars = with_finite_prices(history)
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in BAR_VALUE_COLUMNS))
    is_inconsistent = (
        (F.least(*PRICE_COLUMNS) <= 0)
        | (F.col("volume") < 0)
        | (F.col("high_price") < F.col("low_price"))
    )
    checks = {
        "undated_rows": F.col("bar_date").isNull(),
        "incomplete_rows": is_incomplete,
        "inconsistent_rows": is_inconsistent,
        "conflicting_rows": F.col("close_price") != F.col("winning_close"),
    }
    per_file = SeriesSpec(BY_BASKET_AND_TICKER.keys, date="month")
    duplicates = materialize(_find_duplicate_bars(bars))
    conflicts = duplicates.filter("is_disputed").select(
        *BAR_KEY_COLUMNS, "winning_close"
    )
    joined = balanced_join(bars, conflicts, BAR_KEY_COLUMNS, "left", counts=duplicates)
    monthly = _aggregate_by_month(
        joined,
        per_file.keys,
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )

    # In the day bitmask, gaps within a month are the runs of zeros between ones.
    zero_runs = F.split(F.btrim(F.bin("days"), F.lit("0")), "1")
    gap_within_month = F.when(
        F.bit_count("days") > 1, F.length(F.array_max(zero_runs)) + 1
    )
    gap_between_months = F.datediff("first_date", per_file.previous("last_date"))
    duplicate_count = F.coalesce(F.col("stored_rows") - F.bit_count("days"), F.lit(0))
    return (
        monthly.withColumns(
            {
                "gap_days": F.greatest(gap_within_month, gap_between_months),
                "repeated_rows": duplicate_count,
            }
        )
        .groupBy(*per_file.keys)
        .agg(
            *(F.sum(name).alias(name) for name in QUALITY_COUNTS),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )


def missed_sessions(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each run of consecutive sessions where a universe ticker has no close, and the ``fetch_span`` to fill it.

    Sessions are the distinct dates across all bars. Gaps are counted from a ticker's first bar, or from the first
    session if it has none. They are derived from adjacent closes, which avoids a cross join with the calendar.
    """
    sessions = Sessions.of(bars)
    num_sessions = len(sessions.days)
    by_session = SeriesSpec(date="session")
    ticker_sessions = restrict_to_universe(bars, universe).select(
        "ticker",
        sessions.number(F.col("bar_date")).alias("session"),
        F.col("close_price").isNotNull().alias("closed"),
    )
    # A sentinel close just after the last session terminates any gap that is still open.
    sentinels = universe.select("ticker", F.lit(num_sessions), F.lit(True)).distinct()
    previous_close_session = F.max(F.when(F.col("closed"), F.col("session"))).over(
        by_session.before
    )
    missed_from = F.coalesce(
        previous_close_session + 1, F.min("session").over(by_session.before), F.lit(0)
    )
    can_end_gap = by_session.previous("session").isNotNull() | (
        F.col("session") == num_sessions
    )
    gap_start = F.col("missed_from")
    gap_stop = F.col("session")
    with_gap_starts = ticker_sessions.union(sentinels).withColumn(
        "missed_from", F.when(can_end_gap, missed_from)
    )
    return with_gap_starts.filter(F.col("closed") & (gap_start < gap_stop)).select(
        "ticker",
        sessions.date(gap_start).alias("first_date"),
        sessions.date(gap_stop - 1).alias("last_date"),
        (gap_stop - gap_start).cast("long").alias("missed_sessions"),
        (gap_stop == num_sessions).alias("is_open"),
        F.when(gap_start >= num_sessions - DAILY_SESSIONS, DAILY_SPAN)
        .otherwise(FULL_SPAN)
        .alias("fetch_span"),
    )


def find_pending_revisions(
    stored: DataFrame, fetched: DataFrame, order: Sequence[str] = DELTA_ORDER
) -> DataFrame:
    """Return the bars that upserting ``fetched`` would insert or update, with the columns that differ."""
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
        for name in BAR_VALUE_COLUMNS
    ]
    diff = join_stored_and_fetched(stored, fetched, order).select(
        *BAR_KEY_COLUMNS,
        F.when(F.col("old").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.col("old.close_price").alias("old_close"),
        F.col("close_price").alias("new_close"),
        F.col("old.volume").alias("old_volume"),
        F.col("volume").alias("new_volume"),
    )
    return diff.filter(
        (F.col("change_type") == "insert") | (F.col("changed_columns") != "")
    )


def feed_health(deliveries: DataFrame, members: DataFrame) -> DataFrame:
    """Count delivered rows, undated rows, tickers received and missing members per basket and ``fetch_date``."""
    distinct_members = members.select("basket_id", "ticker").distinct()
    per_ticker = deliveries.groupBy("basket_id", "fetch_date", "ticker").agg(
        F.count("*").alias("rows"),
        F.count_if("is_undated").alias("undated"),
        F.max("fetched_at").alias("fetched_at"),
    )
    per_day = (
        per_ticker.join(
            distinct_members.withColumn("is_member", F.lit(True)),
            ["basket_id", "ticker"],
            "left",
        )
        .groupBy("basket_id", "fetch_date")
        .agg(
            F.sum("rows").alias("delta_rows"),
            F.sum("undated").alias("undated_rows"),
            F.count("*").alias("tickers"),
            F.count("is_member").alias("members_heard"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    basket_sizes = distinct_members.groupBy("basket_id").agg(
        F.count("*").alias("members")
    )
    missing_count = (F.coalesce("members", F.lit(0)) - F.col("members_heard")).alias(
        "missing_tickers"
    )
    return per_day.join(basket_sizes, "basket_id", "left").select(
        "basket_id",
        "fetch_date",
        "delta_rows",
        "undated_rows",
        "tickers",
        missing_count,
        "last_fetched_at",
    )


def _aggregate_by_month(
    bars: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate by key and month into ``stored_rows``, the date range and ``days``, a bitmask of the days present.

    The bitmask preserves every distinct date while shuffling about one row in twenty.
    """
    return bars.groupBy(*keys, F.trunc("bar_date", "month").alias("month")).agg(
        F.count("*").alias("stored_rows"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.expr("bit_or(shiftleft(1L, day(bar_date)))").alias("days"),
        *extra_aggs,
    )


def _find_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Return each duplicated bar key with its ``count``, its first close by ``row_id`` and whether closes conflict."""
    has_conflict = F.col("bar_date").isNotNull() & (
        F.min("close_price") != F.max("close_price")
    )
    per_key = bars.groupBy(*BAR_KEY_COLUMNS).agg(
        F.count("*").alias("count"),
        F.min_by("close_price", "row_id").alias("winning_close"),
        has_conflict.alias("is_disputed"),
    )
    return per_key.filter(F.col("count") > 1)


def find_adjustment_periods(
    history: DataFrame, reloaded: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Split each basket's series into periods where the ``reloaded`` close is a constant ``factor`` of the stored one.

    A split or dividend rescales all earlier closes, which an incremental fetch cannot repair. A period ends where
    the ratio changes by more than the relative ``tolerance``. Its ``verdict`` is ``agrees``, ``rescaled`` or, for
    an isolated mismatch, ``single_bar``. Dates without two positive closes are skipped and do not end a period.
    """
    series = BY_BASKET_AND_TICKER
    ratio = F.col("ratio")
    factor = F.col("factor")
    stored = deduplicate_bars(history, (*series.keys, series.date)).filter(
        F.col("close_price") > 0
    )
    adjusted = reloaded.filter(F.col("close_price") > 0).select(
        *BAR_KEY_COLUMNS, F.col("close_price").alias("adjusted")
    )
    pairs = stored.join(adjusted, list(BAR_KEY_COLUMNS)).withColumn(
        "ratio", F.col("adjusted") / F.col("close_price")
    )
    ratio_changed = F.abs(ratio - series.previous(ratio)) > tolerance * series.previous(
        ratio
    )
    with_period_ids = pairs.withColumn("moves", ratio_changed).withColumn(
        "stretch", F.count_if("moves").over(series.so_far)
    )
    periods = with_period_ids.groupBy(*series.keys, "stretch").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count("*").alias("paired_bars"),
        F.avg(ratio).alias("factor"),
    )
    verdict = F.when(F.abs(factor - 1) <= tolerance, "agrees").when(
        F.col("paired_bars") == 1, "single_bar"
    )
    return periods.drop("stretch").withColumn("verdict", verdict.otherwise("rescaled"))
